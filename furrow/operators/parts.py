"""Labelled rows, per-id truth and the hash holdout of a labelled table.

These are the shared starting points of most jobs: which rows carry a usable
label, which ids form the validation part, and what each id's true label is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow import presets
from furrow.functions.hashing import id_bucket, in_holdout
from furrow.operators.features import label_of, ordered_code


def valid_label(col: str | Column, labels: Sequence[str] = presets.LABELS) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(*labels)


def labelled_unique_rows(
    df: DataFrame,
    id_col: str = presets.ID,
    target: str = presets.TARGET,
    labels: Sequence[str] = presets.LABELS,
) -> DataFrame:
    """Distinct rows with a label in ``labels``; an id carried by two different such rows is dropped.

    One aggregation keyed by id: the smallest and largest whole row per id are
    equal exactly when the id has one distinct row.  Both are partial
    aggregates, so exact repeats collapse before the shuffle and a hot id
    costs no more than a cold one.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    grouped = (
        df.where(valid_label(target, labels))
        .groupBy(id_col)
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .where(F.col("_lo").eqNullSafe(F.col("_hi")))
    )
    return grouped.select(*[F.col("_lo")[c].alias(c) for c in cols])


def row_print(columns: Sequence[str]) -> Column:
    """A 64-bit hash that stands for a whole row among the few rows of its id.

    Spark's hash passes over NULLs, so the places of the NULLs are hashed too.
    """
    values = [F.col(c) for c in columns]
    nulls = F.concat(*[F.when(v.isNull(), F.lit("1")).otherwise(F.lit("0")) for v in values])
    return F.xxhash64(*values, nulls)


def single_row_ids(df: DataFrame, id_col: str = presets.ID, **carried: Column) -> DataFrame:
    """Every id, whether all of its rows are equal (``single``), and the smallest value of each ``carried`` number.

    Rows are compared by ``row_print``, so a few numbers an id pass the shuffle instead of whole rows.
    """
    ends = df.select(id_col, row_print(df.columns).alias("_p"), *[c.alias(n) for n, c in carried.items()]).groupBy(id_col).agg(
        F.min("_p").alias("_first"), F.max("_p").alias("_last"), *[F.min(n).alias(n) for n in carried])
    return ends.select(id_col, (F.col("_first") == F.col("_last")).alias("single"), *carried)


def labelled_ids(df: DataFrame, id_col: str = presets.ID, target: str = presets.TARGET,
                 labels: Sequence[str] = presets.LABELS) -> DataFrame:
    """id, label and ``single`` of every id with a label in ``labels``; ``labelled_unique_rows`` keeps the single ones."""
    ids = single_row_ids(df.where(valid_label(target, labels)), id_col, _code=ordered_code(target, labels))
    return ids.select(id_col, label_of(F.col("_code"), labels).alias("label"), "single")


def id_truth(
    df: DataFrame,
    id_col: str = presets.ID,
    target: str = presets.TARGET,
    labels: Sequence[str] = presets.LABELS,
) -> DataFrame:
    """One row per id whose rows all agree on one label in ``labels``: id, truth."""
    return (
        df.select(id_col, ordered_code(target, labels).alias("_code"))
        .groupBy(id_col)
        .agg(
            F.min("_code").alias("_lo"),
            F.max("_code").alias("_hi"),
            F.count(F.lit(1)).alias("_n"),
            F.count("_code").alias("_ok"),
        )
        .where((F.col("_n") == F.col("_ok")) & (F.col("_lo") == F.col("_hi")))
        .select(F.col(id_col), label_of(F.col("_lo"), labels).alias("truth"))
    )


def holdout_ids(df: DataFrame, id_col: str = presets.ID, fraction: float = presets.HOLDOUT_FRACTION) -> DataFrame:
    """Distinct ids of the hash holdout."""
    return df.select(id_col).where(in_holdout(id_col, fraction)).distinct()


def holdout_rows(df: DataFrame, id_col: str = presets.ID, fraction: float = presets.HOLDOUT_FRACTION) -> DataFrame:
    """Every row whose id falls in the hash holdout, repeats kept."""
    return df.where(in_holdout(id_col, fraction))


def train_rows(df: DataFrame, id_col: str = presets.ID, fraction: float = presets.HOLDOUT_FRACTION) -> DataFrame:
    """Every row whose id falls outside the hash holdout, repeats kept."""
    return df.where(~in_holdout(id_col, fraction))


def with_bucket(df: DataFrame, id_col: str = presets.ID) -> DataFrame:
    return df.withColumn("bucket", id_bucket(id_col))


def labelled_train_rows(
    df: DataFrame,
    id_col: str = presets.ID,
    target: str = presets.TARGET,
    labels: Sequence[str] = presets.LABELS,
    fraction: float = presets.HOLDOUT_FRACTION,
) -> DataFrame:
    """Training-part rows with a usable label, repeats kept."""
    return train_rows(df, id_col, fraction).where(valid_label(target, labels))
