"""Streaming leaderboard: prediction-file lines arrive in any order and in pieces.

Each micro-batch appends its lines to a line table (one folder per batch id,
overwritten on replay, so a replayed batch is not doubled) and recomputes
the contract status and scores of only the files it touched, from all of
their lines so far.  The per-file results form a table that is replaced by
a new version each batch; ranking happens when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.operators import predictions as pred
from furrow.sources.sinks import read_current, versions, write_table

LINE_SCHEMA = "file string, line_no bigint, cells array<string>"


def _file_results(lines: DataFrame, hold: pred.Holdout) -> DataFrame:
    status = pred.contract_status(lines, hold.ids)
    summary = pred._rounded_summary(pred.scored_lines(lines, status, hold.truth))
    return status.drop("rows").join(summary, "file", "left")


def maintain(stream: DataFrame, hold: pred.Holdout, root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Run the streaming leaderboard; tables live under ``root`` (lines/ and files/)."""
    spark = stream.sparkSession
    lines_path, files_path = f"{root}/lines", f"{root}/files"

    def batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{lines_path}/batch={batch_id}")
        touched = df.select("file").distinct()
        all_lines = spark.read.parquet(lines_path).select("file", "line_no", "cells").dropDuplicates(
            ["file", "line_no"])
        fresh = _file_results(all_lines.join(touched, "file", "left_semi"), hold)
        if versions(spark, files_path):
            kept = read_current(spark, files_path).join(touched, "file", "left_anti")
            fresh = kept.unionByName(fresh)
        write_table(fresh, files_path, force=True)

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch)
    q = (w.trigger(availableNow=True) if once else w.trigger(processingTime="30 seconds")).start()
    if once:
        q.awaitTermination()
    return q


def current(spark: SparkSession, root: str, benchmark: str = "full") -> DataFrame:
    """The ranked leaderboard over every line received so far."""
    j = read_current(spark, f"{root}/files")
    is_ok = F.col("status") == "ok"
    out = j.select(
        "file",
        F.when(is_ok, F.lit("ok")).otherwise(F.concat(F.lit("error: "), F.col("status"))).alias("status"),
        F.lit(benchmark).alias("benchmark"),
        *[F.when(is_ok, F.coalesce(F.col(c), F.lit(0) if c == "rows" else F.lit(None))).alias(c)
          for c in ("rows", "balanced_accuracy", "recall_low", "recall_medium", "recall_high")],
    )
    order = Window.orderBy(F.col("status").asc(), F.col("balanced_accuracy").desc_nulls_last(), F.col("file").asc())
    return out.select(F.row_number().over(order).alias("rank"), *out.columns)
