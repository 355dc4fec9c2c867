"""Run summary files: JSON bodies parsed with a declared schema, invalid bodies set aside."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values are read as text first, so that a value of an unexpected type does not make its body invalid.
SUMMARY_FIELDS = (
    "approach", "benchmark", "commit", "description", "error", "metric_direction", "metric_name", "metric_value",
    "metrics", "run_id", "runtime_seconds", "status", "working_tree_dirty",
)
METRIC_FIELDS = ("rows", "balanced_accuracy", "recall_low", "recall_medium", "recall_high")
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowNonNumericNumbers": "true",
                "allowSingleQuotes": "false"}


def _texts(fields: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in (*fields, "_corrupt"))


def _number(text: Column) -> Column:
    """The number that ``text`` states; NULL for NaN and for anything else."""
    value = text.try_cast("double")
    return F.when(~F.isnan(value), value)


def _stands_alone(body: Column) -> Column:
    """Whether nothing follows the first JSON value.

    Text after it breaks the array or the object that is put around the whole body.
    """
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string, string>>", JSON_OPTIONS)
    held = F.from_json(F.concat(F.lit('{"held": '), body, F.lit("}")),
                       "held map<string, string>, _corrupt string", JSON_OPTIONS)
    return F.coalesce((F.size(listed) == 1) & held["_corrupt"].isNull(), F.lit(False))


def parse_summaries(summaries: DataFrame) -> DataFrame:
    """All bodies with the parsed object ``j``, its ``metrics`` and ``valid`` (one complete JSON object)."""
    parsed = summaries.withColumn("j", F.from_json("body", _texts(SUMMARY_FIELDS), JSON_OPTIONS))
    parsed = parsed.withColumn("metrics", F.from_json("j.metrics", _texts(METRIC_FIELDS), JSON_OPTIONS))
    valid = F.col("j").isNotNull() & F.col("j._corrupt").isNull() & F.col("body").rlike(r"^\s*\{")
    return parsed.withColumn("valid", F.coalesce(valid & _stands_alone(F.col("body")), F.lit(False)))


def summary_metric(parsed: DataFrame) -> DataFrame:
    """project, path, ``valid`` and the metric value of every body, NULL where the body is invalid."""
    return parsed.select("project", "path", "valid",
                         F.when(F.col("valid"), _number(F.col("j.metric_value"))).alias("metric_value"))


def summary_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of the valid bodies; NaN numbers become NULL."""
    j, metrics = F.col("j"), F.col("metrics")
    return parsed.where("valid").select(
        "project", "path",
        *[j[c].alias(c) for c in ("run_id", "commit", "benchmark", "approach", "status", "metric_name",
                                  "metric_direction")],
        _number(j["metric_value"]).alias("metric_value"),
        _number(j["runtime_seconds"]).alias("runtime_seconds"),
        F.when(j["working_tree_dirty"].isin("true", "false"), j["working_tree_dirty"] == "true")
        .alias("working_tree_dirty"),
        _number(metrics["rows"]).try_cast("bigint").alias("rows"),
        *[_number(metrics[c]).alias(c) for c in METRIC_FIELDS[1:]],
        j["error"].alias("error"),
        j["description"].alias("description"),
    )


def run_summary_ingest(summaries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows of valid bodies, quarantined (project, path) of invalid ones)."""
    parsed = parse_summaries(summaries)
    rows = summary_rows(parsed).drop("description")
    quarantine = parsed.where(~F.col("valid")).select("project", "path")
    return rows, quarantine


def ledger_lines(summary: DataFrame) -> DataFrame:
    """Ledger text lines of parsed summaries: fixed decimals, tabs in descriptions replaced, snapshot from path."""
    mv = F.col("metric_value")
    return summary.select(
        "project", "run_id", "commit", "benchmark", "approach", "metric_name", "metric_direction",
        F.when(mv.isNull(), F.lit("nan")).otherwise(F.format_string("%.6f", mv)).alias("metric_value"),
        F.when(F.col("runtime_seconds").isNotNull(), F.format_string("%.1f", F.col("runtime_seconds")))
        .alias("runtime_seconds"),
        "status",
        F.regexp_replace(F.regexp_replace(F.translate(F.col("description"), "\t", " "), r"^\s+", ""), r"\s+$", "")
        .alias("description"),
        F.regexp_replace(F.col("path"), "/summary\\.json$", "").alias("snapshot"),
    )
