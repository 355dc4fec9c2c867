"""Labelled documents to learn from, and the fixed fifth of all documents that is held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str = "doc_id") -> Column:
    """0 to 4, by the CRC-32 of the id written as text; null for a null id."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(5))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Up to ``rows`` labelled documents outside the held-out fold, as (``doc_id``, ``text``, ``label``).

    The sample is drawn by a hash of the id.  An id with both labels counts as 1; null labels don't count.
    """
    known = labels.where(F.col(label).isNotNull() & (fold() != 0)).groupBy("doc_id")
    known = known.agg(F.max(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``rows`` ids
