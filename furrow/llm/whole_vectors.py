"""Vectors turned into whole numbers, so that every machine computes the same distances and products."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(table: DataFrame, key: str, vector: str, scale: int, keep: Sequence[str] = ()) -> DataFrame:
    """(``id``, ``v``, ``kept``): each component x as floor(scale * x), and the columns ``keep`` as one struct.

    Rows whose id or vector is null, or whose vector is empty or holds a null or non-finite number, are left out,
    and so are vectors whose length isn't the most common one.
    """
    kept = F.struct(*[F.col(c) for c in keep]) if keep else F.lit(None).cast("string")
    rows = table.select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), kept.alias("kept")
    )
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.where(F.col("id").isNotNull() & finite & (F.size("v") > 0))
    usual = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    rows = rows.where(F.size("v") == (usual["d"] if usual else 0))
    return rows.withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("long")))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)
