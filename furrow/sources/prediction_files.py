"""Prediction CSV files on disk as lines: file, line_no, cells.

This is the shape the prediction-file contract and the scorers take
(``furrow.operators.predictions``): ``line_no`` 0 is a file's header and data
lines follow in file order.

Files are read as text, so a large file is split across many tasks.  Within
one split, rows keep file order, so a row's position in its split comes from
``monotonically_increasing_id`` minus the split's first id.  Line numbers are
exact: the line counts per split (one small row per split) are summed in file
order to give each split's first line number, and that table is joined back.
No window or shuffle runs over the lines themselves, so one very large file
costs no more per task than many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.operators.joins import lookup_join


# A comma outside quotes: an even number of quotes follows it.
_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _unquoted(cell: Column) -> Column:
    inner = F.regexp_replace(F.regexp_extract(cell, r'(?s)^"(.*)"$', 1), '""', '"')
    return F.when(cell.rlike(r'(?s)^".*"$'), inner).otherwise(cell)


def read_prediction_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of the CSV files at ``paths`` (globs allowed): file, line_no, cells.

    ``cells`` splits the line on commas outside quotes and removes the quotes
    around a field; an empty field is a NULL element and a trailing carriage
    return is dropped.
    """
    raw = spark.read.text(paths if isinstance(paths, str) else list(paths)).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value"),
    )
    per_split = raw.groupBy("file", "_start").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_pos").alias("_first"))
    before = Window.partitionBy("file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select(
        "file", "_start", "_first", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_offset"))
    cells = F.split(F.regexp_replace(F.col("value"), "\r$", ""), _COMMA, -1)
    return lookup_join(raw, offsets, ["file", "_start"], "inner").select(
        "file",
        (F.col("_offset") + F.col("_pos") - F.col("_first")).alias("line_no"),
        F.transform(cells, lambda c: F.nullif(_unquoted(c), F.lit(""))).alias("cells"),
    )
