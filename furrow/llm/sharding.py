"""K-d tree partitioning of documents into shards of nearly equal bytes.

The documents lie in a space of metadata: language, source and size.  Starting with one node for all of them, a
node that still stands for several shards is split at the weighted median of its widest dimension, the weights
being bytes, so that both sides get bytes in proportion to their shards.  Medians come from histograms that Spark
aggregates: one over the widest dimension, and one over a row hash inside the bin where the median falls, so a
value shared by a third of all rows is divided as well.  No text is shuffled.

Defined cases: a null text has no bytes of its own; null metadata is a value like any other; repeated rows are
separate rows; an empty table gives an empty result; other columns aren't read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.tables import numbered_within, read_table, stored

SHARDS = 24
ROW_BYTES = 8
BINS = 4096


def _unit_hash(*columns: str | Column) -> Column:
    """A stable number from 0 to 1 for the given values."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def _bin(value: Column) -> Column:
    return F.least(F.floor(value * BINS), F.lit(BINS - 1)).cast("int")


def _cut(histogram: DataFrame, key: str, share: str) -> DataFrame:
    """For each node the bin in which the running bytes reach ``share``, and the bytes missing before that bin."""
    running = Window.partitionBy("first").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    below = F.col("sum_") - F.col("bytes_")
    return (
        histogram.withColumn("sum_", F.sum("bytes_").over(running))
        .where(F.col("sum_") >= F.col(share))
        .groupBy("first", share)
        .agg(F.min(F.struct(key, (F.col(share) - below).alias("missing"), "bytes_")).alias("cut_"))
        .select("first", F.col(f"cut_.{key}").alias(key), "cut_.missing", F.col("cut_.bytes_").alias("in_bin"))
    )


def split_nodes(rows: DataFrame, dimensions: list[str]) -> DataFrame:
    """Split every node that stands for more than one shard.

    ``rows`` holds ``size``, the ``dimensions`` (0 to 1), ``tie`` (0 to 1) and the node as ``first`` (its first
    shard) and ``leaves`` (how many shards it stands for).  Tables of nodes and cuts have a row a node at most.
    """
    open_rows = F.col("leaves") > 1
    lows, highs = [F.min(d).alias(f"{d}_lo") for d in dimensions], [F.max(d).alias(f"{d}_hi") for d in dimensions]
    nodes = rows.where(open_rows).groupBy("first", "leaves").agg(F.sum("size").alias("total"), *lows, *highs)
    spans = [
        F.struct(
            (F.col(f"{d}_hi") - F.col(f"{d}_lo")).alias("width"), F.lit(-i).alias("order"), F.col(f"{d}_lo").alias("lo")
        )
        for i, d in enumerate(dimensions)
    ]
    widest = nodes.select(
        "first",
        (F.col("total") * F.floor(F.col("leaves") / 2) / F.col("leaves")).alias("wanted"),
        F.array_max(F.array(*spans)).alias("span"),
    )
    value = F.element_at(F.array(*dimensions), (1 - F.col("span.order")).cast("int"))
    scaled = F.when(F.col("span.width") > 0, (value - F.col("span.lo")) / F.col("span.width")).otherwise(F.lit(0.0))
    placed = rows.join(F.broadcast(widest), "first", "left").withColumn("bin", _bin(scaled))
    coarse = placed.where(open_rows).groupBy("first", "wanted", "bin").agg(F.sum("size").alias("bytes_"))
    cuts = _cut(coarse, "bin", "wanted").select("first", F.col("bin").alias("cut_bin"), "missing")
    inside = placed.join(F.broadcast(cuts), "first", "left").withColumn("fine", _bin(F.col("tie")))
    fine = (
        inside.where(open_rows & (F.col("bin") == F.col("cut_bin")))
        .groupBy("first", "missing", "fine")
        .agg(F.sum("size").alias("bytes_"))
        .withColumnRenamed("missing", "lacking")
    )
    nearest = F.when(2 * F.col("missing") >= F.col("in_bin"), F.col("fine") + 1).otherwise(F.col("fine"))
    fine_cuts = _cut(fine, "fine", "lacking").select("first", nearest.alias("cut_fine"))
    left = (F.col("bin") < F.col("cut_bin")) | (
        (F.col("bin") == F.col("cut_bin")) & (F.col("fine") < F.col("cut_fine"))
    )
    half = F.floor(F.col("leaves") / 2).cast("int")
    return inside.join(F.broadcast(fine_cuts), "first", "left").select(
        *[c for c in rows.columns if c not in ("first", "leaves")],
        F.when(open_rows & ~left, F.col("first") + half).otherwise(F.col("first")).alias("first"),
        F.when(~open_rows, F.col("leaves")).when(left, half).otherwise(F.col("leaves") - half).alias("leaves"),
    )


def shards_for(total_bytes: int, target_bytes: int) -> int:
    """Shards needed for leaves of about ``target_bytes``."""
    return max(1, round(total_bytes / target_bytes))


def shard_documents(docs: DataFrame, shards: int = SHARDS, metadata: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Shard and slot of every document; shards are nearly equal in bytes.

    ``size`` is the text's UTF-8 bytes plus 8, ``slot`` the gapless place inside the shard.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        *[_unit_hash(F.coalesce(F.col(m).cast("string"), F.lit("\0"))).alias(f"at_{m}") for m in metadata],
    )
    dimensions = [*(f"at_{m}" for m in metadata), "at_size"]
    placed = rows.select(
        "*",
        F.least(F.log2("size") / 32, F.lit(1.0)).alias("at_size"),
        _unit_hash("doc_id", "text_crc32").alias("tie"),
        F.lit(0).alias("first"),
        F.lit(shards).alias("leaves"),
    )
    placed = stored(placed, "shard-rows")
    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        placed = stored(split_nodes(placed, dimensions), "shard-rows")
    final = placed.select("doc_id", "size", "text_crc32", F.col("first").alias("shard"))
    return numbered_within(final, ["shard"], "slot", final.count()).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table in 24 shards."""
    return shard_documents(read_table(spark, folder, "documents"))
