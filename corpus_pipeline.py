"""From raw documents to packed training sequences, one operator a stage.

Every stage but the last returns rows of the documents table; the last returns the pieces of the documents with
their token ids and places in the sequences.  Each result is written as Parquet and read again before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.llm.near_duplicates import drop_near_duplicates
from furrow.llm.packing import pack_documents
from furrow.llm.private_data import sanitised
from furrow.llm.quality_classifier import keep_good_documents
from furrow.llm.quality_rules import quality_filter
from furrow.llm.tables import read_table, stored


def apply_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality_filter(docs)


def apply_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, learned from the labels table, scores below its threshold."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def apply_deduplication(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def apply_sanitisation(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts."""
    return sanitised(docs)


def apply_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them, token ids included, into sequences of 1,024 tokens."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", apply_rules),
    ("quality classifier", apply_classifier),
    ("near duplicates", apply_deduplication),
    ("personal data", apply_sanitisation),
    ("packing", apply_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
