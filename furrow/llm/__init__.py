"""Operators of a training-data pipeline for language models: filtering, scoring, deduplication, packing."""
