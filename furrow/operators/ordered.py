"""Ordered scans within groups that stay parallel when one group holds most rows.

A plain ``Window.partitionBy(group).orderBy(order)`` sends a whole group to
one task.  Here rows are range-partitioned on (group, order) instead, so a
hot group is cut into several consecutive partitions.  Each partition
computes its local result with a window keyed by (partition, group), and the
only state that crosses partitions is one carry value per partition: the
count or extreme of the rows of the same group in earlier partitions.  The
carry table therefore has at most one row per partition and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.session import stored


def _ranged(df: DataFrame, group_cols: Sequence[str], order_col: str, partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c) for c in group_cols], F.col(order_col))
    return ranged.withColumn("_pid", F.spark_partition_id())


def _carry_join(local: DataFrame, carry: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    cond = local["_pid"] == carry["_cpid"]
    for c in group_cols:
        cond = cond & local[c].eqNullSafe(carry[f"_c_{c}"])
    return local.join(F.broadcast(carry), cond, "left")


def ordered_index(df: DataFrame, group_cols: Sequence[str], order_col: str, out_col: str,
                  partitions: int | None = None) -> DataFrame:
    """``df`` plus ``out_col``: the 0-based position of each row in its group by ``order_col``."""
    ranged = _ranged(df, group_cols, order_col, partitions)
    w = Window.partitionBy("_pid", *group_cols).orderBy(order_col)
    local = ranged.withColumn("_local", F.row_number().over(w) - 1).persist(StorageLevel.MEMORY_AND_DISK)
    counts = local.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        counts.withColumn("_off", F.sum("_n").over(before))
        .where(F.col("_off").isNotNull())
        .select(F.col("_pid").alias("_cpid"), *[F.col(c).alias(f"_c_{c}") for c in group_cols], "_off")
    )
    out = _carry_join(local, carry, group_cols)
    return out.withColumn(out_col, F.col("_local") + F.coalesce(F.col("_off"), F.lit(0))).select(
        *df.columns, out_col)


def running_extreme(df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str, out_col: str,
                    how: str = "min", partitions: int | None = None) -> DataFrame:
    """``df`` plus ``out_col``: the min (or max) of non-NULL ``value_col`` over the group's rows up to this one."""
    agg = F.min if how == "min" else F.max
    pick = F.least if how == "min" else F.greatest
    ranged = _ranged(df, group_cols, order_col, partitions)
    w = Window.partitionBy("_pid", *group_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", agg(value_col).over(w)).persist(StorageLevel.MEMORY_AND_DISK)
    parts = local.groupBy("_pid", *group_cols).agg(agg(value_col).alias("_part"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        parts.withColumn("_prev", agg("_part").over(before))
        .withColumn("_seen", F.count(F.lit(1)).over(before))
        .where(F.col("_seen") > 0)
        .select(F.col("_pid").alias("_cpid"), *[F.col(c).alias(f"_c_{c}") for c in group_cols], "_prev")
    )
    out = _carry_join(local, carry, group_cols)
    return out.withColumn(out_col, pick(F.col("_local"), F.col("_prev"))).select(*df.columns, out_col)


def exact_median(values: DataFrame, value_col: str, partitions: int | None = None) -> float | None:
    """The median of the non-NULL ``value_col``: the mean of the two middle values if their number is even.

    Repeats collapse into counts first.  The distinct values are cut into ranges, the ranges' counts tell which of them
    holds a middle rank, and only that range is sorted, so no task holds all values.
    """
    x = F.col(value_col).cast("double")
    counts = values.where(x.isNotNull()).groupBy(x.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    ranged = stored(_ranged(counts, [], "_v", partitions), "median_ranges")
    sizes = sorted(tuple(r) for r in ranged.groupBy("_pid").agg(F.sum("_n")).collect())  # one row a partition
    total = sum(n for _, n in sizes)
    if not total:
        return None

    def at_rank(rank: int) -> float:
        before = 0
        for pid, n in sizes:
            if rank < before + n:
                break
            before += n
        upto = F.sum("_n").over(Window.partitionBy("_pid").orderBy("_v"))
        part = ranged.where(F.col("_pid") == pid).withColumn("_upto", upto)
        return part.where(F.col("_upto") > rank - before).agg(F.min("_v")).first()[0]

    middle = {rank: at_rank(rank) for rank in {(total - 1) // 2, total // 2}}
    return sum(middle.values()) / len(middle)
