"""Reconciling a run ledger with the archived summaries of its runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.sources.summaries import parse_summaries, summary_metric

TOLERANCE = 0.000001


def ledger_audit(ledger: DataFrame, summaries: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """One row for each summary file that exists or that a ledger line points to, with the first finding that applies.

    Findings: no_ledger_line, no_summary, invalid_summary, repeated_line, metric_differs, ok.  Lines without a snapshot
    point to the path NULL.  Both tables are counted by (project, path) together, so neither is joined row by row.
    """
    metric = F.col("metric_value")
    lines = ledger.select("project", F.concat("snapshot", F.lit("/summary.json")).alias("path"),
                          F.lit(1).alias("line"), F.when(~F.isnan(metric), metric).alias("ledger_metric"))
    files = summary_metric(parse_summaries(summaries)).select(
        "project", "path", F.lit(1).alias("file"), "valid", F.col("metric_value").alias("summary_metric"))
    both = lines.unionByName(files, allowMissingColumns=True).groupBy("project", "path").agg(
        F.count("line").alias("ledger_lines"), F.max("ledger_metric").alias("_metric"),
        F.count("file").alias("_files"), F.bool_and("valid").alias("_valid"),
        F.max("summary_metric").alias("summary_metric"))
    both = both.withColumn("ledger_metric", F.when(F.col("ledger_lines") == 1, F.col("_metric")))
    a, b = F.col("ledger_metric"), F.col("summary_metric")
    finding = (
        F.when(F.col("ledger_lines") == 0, "no_ledger_line")
        .when(F.col("_files") == 0, "no_summary")
        .when(~F.col("_valid"), "invalid_summary")
        .when(F.col("ledger_lines") > 1, "repeated_line")
        .when((a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) > tolerance, F.lit(False)), "metric_differs")
        .otherwise("ok")
    )
    return both.select("project", "path", "ledger_lines", "ledger_metric", "summary_metric", finding.alias("finding"))
