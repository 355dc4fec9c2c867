"""Whole reports: the data profile of both bundles, the ledger analysis, and benchmark creation.

Reports return one long table (section, subject, key, metric, value) so that
sections of different shapes stack into a single DataFrame that can be
stored, filtered or rendered.  Each section is one of the library's
aggregations and reads only the columns it needs; no table is cached.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import presets
from furrow.operators import ledger as led
from furrow.operators import profile, splits
from furrow.sources import sinks

REPORT_SCHEMA = "section string, subject string, key string, metric string, value string"


def _long(df: DataFrame, section: str, subject: Column | str, key: Column | str, metrics: list[str]) -> DataFrame:
    subj = F.col(subject) if isinstance(subject, str) else subject
    k = F.col(key) if isinstance(key, str) else key
    return df.select(
        F.lit(section).alias("section"), subj.cast("string").alias("subject"), k.cast("string").alias("key"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value"))
                           for m in metrics])),
    )


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def data_profile_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Roles, shapes, duplicates, key checks, NULLs, class balance, level overlap and numeric summaries."""
    t = tables
    ft, fe, fs = t["field_train"], t["field_test"], t["submission_sample"]
    sections = []
    for bundle, (tr, te, sa) in {
        "field": (ft, fe, fs), "pit": (t["pit_laps"], t["pit_laps_test"], t["pit_submission_sample"]),
    }.items():
        roles = profile.profile_shape_roles(spark, tr, te, sa)
        sections.append(_long(roles, "roles", F.lit(bundle), "column", ["role", "in_train", "in_test", "in_sample"]))
    dup = profile.profile_duplicate_rows({n: t[n] for n in ("field_train", "field_test", "pit_laps", "pit_laps_test")})
    sections.append(_long(dup, "duplicates", "table", F.lit(None), ["rows", "duplicate_rows"]))
    keys = profile.profile_key_uniqueness(t)
    sections.append(_long(keys, "keys", "table", F.lit(None), ["rows", "distinct_ids", "unique"]))
    nulls = profile.profile_null_counts({n: t[n] for n in ("field_train", "field_test", "pit_laps", "pit_laps_test")})
    sections.append(_long(nulls, "nulls", "table", "column", ["nulls"]))
    align = profile.id_alignment({"field": (fs, fe), "pit": (t["pit_submission_sample"], t["pit_laps_test"])})
    sections.append(_long(align, "alignment", "bundle", F.lit(None), ["sample_only", "test_only", "aligned"]))
    classes = profile.class_distribution(ft)
    sections.append(_long(classes, "classes", F.lit("field_train"), "label", ["rows", "share"]))
    reg = profile.regression_target(t["pit_laps"], "LapTime_s")
    sections.append(_long(reg, "regression_target", F.lit("pit_laps"), "target",
                          ["rows", "non_null", "distinct_values", "regression_like", "mean", "median", "stddev",
                           "min", "max"]))
    overlap = profile.category_overlap(ft, fe)
    sections.append(_long(overlap, "level_overlap", "column", "level", ["side"]))
    numeric = profile.numeric_summary(ft)
    sections.append(_long(numeric, "numeric", F.lit("field_train"), "feature", ["mean", "stddev", "min", "max"]))
    return _stack(sections)


def ledger_report(ledger: DataFrame) -> DataFrame:
    """Per project: status counts, best run per benchmark, running best, runs to build on and runs to avoid."""
    status = led.status_summary(ledger)
    best = led.best_runs(ledger)
    running = led.running_best(ledger)
    top = led.top_runs(ledger)
    recent = led.recent_runs(ledger)
    return _stack([
        _long(status, "status", "project", "status", ["runs", "keep_rate"]),
        _long(best, "best_run", "project", "benchmark",
              ["line_no", "run_id", "approach", "status", "metric_value", "eligible_runs", "total_runs"]),
        _long(running, "running_best", "project", F.concat_ws("/", F.coalesce("benchmark", F.lit("")),
                                                               F.col("line_no").cast("string")),
              ["run_id", "metric_value", "running_best"]),
        _long(top, "build_on", "project", "rank", ["line_no", "run_id", "benchmark", "approach", "metric_value"]),
        _long(recent, "recent", "project", F.concat_ws("/", "list", F.col("rank").cast("string")),
              ["line_no", "run_id", "status", "metric_value"]),
    ])


SPEC_SCHEMA = (
    "version string, metric string, seed int, valid_fraction double, smoke_train_rows int, smoke_valid_rows int, "
    "target string, id_column string, labels array<string>"
)


def benchmark_spec(spark: SparkSession, version: str = "holdout_v1") -> DataFrame:
    """One row that says how the benchmark's split was made and what is scored on it."""
    return spark.createDataFrame(
        [(version, "balanced_accuracy", presets.SPLIT_SEED, presets.HOLDOUT_FRACTION, presets.SMOKE_TRAIN_ROWS,
          presets.SMOKE_VALID_ROWS, presets.TARGET, presets.ID, list(presets.LABELS))], SPEC_SCHEMA)


def store_benchmark(split: DataFrame, spec: DataFrame, out: str, force: bool = False) -> None:
    """Write split (sorted by id) and spec below ``out`` as one version; an existing one is replaced only if forced.

    Both are moved into place together, so a run stopped at any point leaves both or neither.
    """
    spark = spec.sparkSession
    if not force and sinks.versions(spark, out):
        raise FileExistsError(f"benchmark at {out} exists; set force to replace it")
    staging = f"{out}/_staging-{uuid.uuid4().hex[:12]}"
    split.orderBy(presets.ID).write.parquet(f"{staging}/split")
    spec.coalesce(1).write.json(f"{staging}/spec")
    sinks.publish_version(spark, staging, out, force)


def read_benchmark(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """The split and the spec of the newest benchmark stored below ``out``."""
    current = sinks.current_path(spark, out)
    if current is None:
        raise FileNotFoundError(f"no benchmark at {out}")
    return spark.read.parquet(f"{current}/split"), spark.read.schema(SPEC_SCHEMA).json(f"{current}/spec")


def split_store_roundtrip(spark: SparkSession, field_train: DataFrame, out: str) -> DataFrame:
    """Store the benchmark three times, the last time by force, and compare what is read back with what was built."""
    split, spec = splits.benchmark_split_table(field_train).persist(), benchmark_spec(spark)
    rows = []
    for attempt, force in (("first", False), ("repeat", False), ("forced", True)):
        try:
            store_benchmark(split, spec, out, force)
            outcome = "written"
        except FileExistsError:
            outcome = "refused"
        back, back_spec = read_benchmark(spark, out)
        signed = split.withColumn("_n", F.lit(1)).unionByName(back.withColumn("_n", F.lit(-1)))
        differing = signed.groupBy(*split.columns).agg(F.abs(F.sum("_n")).alias("_n")).agg(F.sum("_n")).first()[0]
        same = back_spec.collect() == spec.collect()
        rows.append((attempt, outcome, back.count(), differing or 0, same))
    split.unpersist()
    return spark.createDataFrame(
        rows, "attempt string, outcome string, rows bigint, differing_rows bigint, spec_equal boolean")


def benchmark_init(spark: SparkSession, field_train: DataFrame, out: str, force: bool = False,
                   version: str = "holdout_v1") -> DataFrame:
    """Create the benchmark once, refusing to overwrite it unless forced; returns its spec and row counts."""
    spec = benchmark_spec(spark, version)
    store_benchmark(splits.benchmark_split_table(field_train), spec, out, force)
    stored, _ = read_benchmark(spark, out)
    counts = stored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("benchmark_split") == "valid").alias("valid_rows"),
        F.count_if(F.col("smoke_split") == "train").alias("smoke_train"),
        F.count_if(F.col("smoke_split") == "valid").alias("smoke_valid"),
    )
    return spec.crossJoin(counts)
