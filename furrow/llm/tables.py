"""Helpers shared by the operators: column names, stored tables and numbering within groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.session import new_scratch_path

ROWS_PER_BUCKET = 50_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    The plan behind it runs a single time, and a lost executor costs only the tasks it ran.
    """
    path = new_scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spare_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name (in any case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def text_or_empty(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def settled(value: Column) -> Column:
    """``value`` as a column that Spark computes where it stands.

    A filter on an ordinary column is moved below the steps that lead to it, with all of them written out again
    for every use.  Spark leaves a filter in place if its column isn't deterministic; this one always is ``value``.
    """
    return F.when(F.monotonically_increasing_id() >= 0, value)


def numbered_within(df: DataFrame, group: list[str], number: str, rows: int) -> DataFrame:
    """Give the rows of each group the numbers 0, 1, 2, ... without bringing a group into one task.

    Rows are dealt to hash buckets of about ``ROWS_PER_BUCKET`` rows; each bucket is numbered on its own and
    starts where the counts of the buckets before it end.  ``rows`` is the row count of ``df``, which should
    be a stored table, because it is read twice.  Rows equal in every column are interchangeable.
    """
    buckets = max(1, -(-rows // ROWS_PER_BUCKET))
    everything = [F.col(c) for c in df.columns]
    dealt = df.withColumn("bucket_", F.pmod(F.xxhash64(*everything), F.lit(buckets)))
    before = Window.partitionBy(*group).orderBy("bucket_").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*group, "bucket_")
        .agg(F.count(F.lit(1)).alias("n_"))
        .withColumn("start_", F.coalesce(F.sum("n_").over(before), F.lit(0)))
        .drop("n_")
    )
    inside = Window.partitionBy(*group, "bucket_").orderBy(*everything)
    return (
        dealt.withColumn("place_", F.row_number().over(inside) - 1)
        .join(starts, [*group, "bucket_"])
        .withColumn(number, (F.col("start_") + F.col("place_")).cast("long"))
        .drop("bucket_", "start_", "place_")
    )
