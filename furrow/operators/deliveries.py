"""Two deliveries of the same labelled table: what drifted between them, and how the later one updates the earlier.

A NaN measure counts as NULL throughout, NULL equals NULL, and text compares exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow import presets
from furrow.operators.parts import single_row_ids
from furrow.session import stored

STATISTICS = ("mean", "stddev", "min", "max")


def without_nan(df: DataFrame, measures: Sequence[str] = presets.MEASURES) -> DataFrame:
    """``df`` with NULL in place of NaN measures."""
    return df.select(*[
        F.when(~F.isnan(F.col(c).cast("double")), F.col(c)).alias(c) if c in measures else F.col(c) for c in df.columns])


def _column_statistics(df: DataFrame, measures: Sequence[str], texts: Sequence[str], out: str) -> DataFrame:
    """(column, statistic, ``out``): the share of NULLs of every column and the moments of each measure, in one scan."""
    every = F.count(F.lit(1))
    found = {(c, "null_share"): F.try_divide(F.count_if(F.col(c).isNull()), every) for c in (*measures, *texts)}
    for c in measures:
        x = F.col(c).cast("double")
        found |= {(c, s): f(x) for s, f in zip(STATISTICS, (F.avg, F.stddev_samp, F.min, F.max), strict=True)}
    wide = df.agg(*[value.alias(f"v{k}") for k, value in enumerate(found.values())])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(s).alias("statistic"), F.col(f"v{k}").alias(out))
        for k, (c, s) in enumerate(found)])))


def drift_profile(old: DataFrame, new: DataFrame, measures: Sequence[str] = presets.MEASURES,
                  texts: Sequence[str] = (*presets.CATEGORICALS, presets.TARGET)) -> DataFrame:
    """column, statistic, level, old_value and new_value.

    Every column has its share of NULLs, each measure its mean, sample deviation, minimum and maximum, and each level
    of a text column its share of all rows, 0 in a table that lacks it.  An empty table has NULL statistics.
    """
    old, new = (without_nan(df.select(*measures, *texts), measures) for df in (old, new))
    sides = [_column_statistics(df, measures, texts, out) for df, out in ((old, "old_value"), (new, "new_value"))]
    statistics = sides[0].join(sides[1], ["column", "statistic"]).select(
        "column", "statistic", F.lit(None).cast("string").alias("level"), "old_value", "new_value")

    both = old.select(*texts, F.lit(1).alias("_old")).unionByName(new.select(*texts, F.lit(0).alias("_old")))
    cells = both.select("_old", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in texts])))
    levels = cells.where("level is not null").groupBy("column", "level").agg(
        F.sum("_old").alias("_o"), F.sum(1 - F.col("_old")).alias("_n"))
    totals = both.agg(F.sum("_old").alias("_all_old"), F.sum(1 - F.col("_old")).alias("_all_new"))
    shares = levels.crossJoin(F.broadcast(totals)).select(  # totals are one row
        "column", F.lit("level_share").alias("statistic"), "level",
        F.coalesce(F.try_divide("_o", "_all_old"), F.lit(0.0)).alias("old_value"),
        F.coalesce(F.try_divide("_n", "_all_new"), F.lit(0.0)).alias("new_value"))
    return statistics.unionByName(shares)


def ambiguous_ids(df: DataFrame, id_col: str = presets.ID) -> DataFrame:
    """Ids carried by rows that are not all alike; a few numbers an id are shuffled to find them, not the rows."""
    return single_row_ids(df, id_col).where(~F.col("single")).select(id_col)


def merge_delivery(base: DataFrame, delivery: DataFrame, id_col: str = presets.ID) -> tuple[DataFrame, DataFrame]:
    """(merged rows, quarantined rows): ``base`` brought up to date with ``delivery``.

    A delivered value replaces the earlier one unless it is NULL.  Each merged row says whether it was ``added``,
    ``updated`` or left ``unchanged``, and which columns changed.  Ids that ``base`` carries on different rows are set
    aside with all their rows (``source`` names the table); a NULL id identifies nothing and is set aside too.
    """
    names = [c for c in base.columns if c != id_col]
    base, delivery = without_nan(base), without_nan(delivery.select(*base.columns))
    unclear = ambiguous_ids(base, id_col).where(F.col(id_col).isNotNull()).withColumn("_unclear", F.lit(True))
    unclear = stored(unclear, "ambiguous_ids")  # both results need them
    rows = base.withColumn("source", F.lit("base")).unionByName(delivery.withColumn("source", F.lit("delivery")))
    rows = rows.join(unclear, id_col, "left")
    aside = F.col("_unclear").isNotNull() | F.col(id_col).isNull()
    # Copies collapse before the shuffle; where a delivery repeats an id with other values, the largest row counts.
    values = F.struct(*names)
    sides = rows.where(~aside).groupBy(id_col).agg(
        F.max(F.when(F.col("source") == "base", values)).alias("_old"),
        F.max(F.when(F.col("source") == "delivery", values)).alias("_new"))
    merged = sides.select(id_col, "_old", *[F.coalesce(F.col("_new")[c], F.col("_old")[c]).alias(c) for c in names])
    known = F.col("_old").isNotNull()
    changed = F.array_compact(F.array(*[
        F.when(known & ~F.col("_old")[c].eqNullSafe(F.col(c)), F.lit(c)) for c in names]))
    merged = merged.withColumn("updated_columns", changed)
    change = F.when(~known, "added").when(F.size("updated_columns") > 0, "updated").otherwise("unchanged")
    return merged.select(*base.columns, change.alias("change"), "updated_columns"), rows.where(aside).drop("_unclear")
