"""Streaming ledger jobs: ingest, status requests, live best runs and daily activity.

Every job reads its source with Structured Streaming and keeps its progress
in a checkpoint folder, so a stopped job resumes where it left off.  Sinks
are either the exactly-once file sink or ``foreachBatch`` writers that
rewrite a complete snapshot as a new table version, which makes a replayed
batch harmless.  Results that depend on a line that may arrive late (such as
a project's metric direction, fixed by its first line) are kept in both
forms in state and resolved when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.operators import ledger as led
from furrow.sources.sinks import read_current, write_table

LEDGER_SCHEMA = (
    "project string, line_no bigint, run_id string, commit string, benchmark string, approach string, "
    "metric_name string, metric_direction string, metric_value double, runtime_seconds double, status string, "
    "description string, snapshot string"
)
REQUEST_SCHEMA = "project string, run_id string, status string, requested_at timestamp, received_at timestamp"


def read_stream(spark: SparkSession, source: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files under ``source`` (a folder or one file) as a stream with a declared schema."""
    from furrow.sources.sinks import _fs

    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, p = _fs(spark, source)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # A stream source lists a folder; a single stored file is picked from its folder by name.
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(source)


def _run(query: StreamingQuery, once: bool) -> None:
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


def _writer(df: DataFrame, checkpoint: str, once: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if once else w.trigger(processingTime="30 seconds")


def ingest(lines: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append normalised lines to a Parquet table with the exactly-once file sink."""
    out = led.normalize(lines).select(*led.LEDGER_COLUMNS)
    q = _writer(out, checkpoint, once).format("parquet").outputMode("append").start(table)
    _run(q, once)
    return q


def _snapshot_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, table, force=True)
    return write


def apply_requests(requests: DataFrame, ledger_lines: DataFrame, winners_table: str, rejected_table: str,
                   checkpoint: str, once: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Validate streaming status requests against the ledger; keep the latest request per run by request time.

    Rejected requests go to an append-only table with their reason.  The
    winning request per (project, run_id) is kept in aggregation state, so a
    late request older than one already applied changes nothing.
    """
    classified = led.classify_requests(ledger_lines, requests)
    rejected = classified.where(F.col("reason").isNotNull())
    rq = _writer(rejected, f"{checkpoint}/rejected", once).format("parquet").outputMode("append").start(rejected_table)
    valid = classified.where(F.col("reason").isNull())
    # Latest requested_at wins, then latest received_at, then the smallest status.
    order = F.struct(-F.unix_micros("requested_at"), -F.unix_micros("received_at"), F.col("status"))
    best = valid.groupBy("project", "run_id").agg(F.min_by(F.struct("status", "requested_at"), order).alias("w"))
    wq = (_writer(best, f"{checkpoint}/winners", once).outputMode("complete")
          .foreachBatch(_snapshot_writer(winners_table)).start())
    _run(rq, once)
    _run(wq, once)
    return rq, wq


def status_after_requests(spark: SparkSession, ledger_lines: DataFrame, winners_table: str) -> DataFrame:
    """The ledger lines with the winning request's status (else their own) and its ``requested_at``."""
    try:
        winners = read_current(spark, winners_table).select(
            "project", "run_id", F.col("w.status").alias("_new"), F.col("w.requested_at").alias("requested_at"))
    except FileNotFoundError:
        winners = spark.createDataFrame([], "project string, run_id string, _new string, requested_at timestamp")
    merged = ledger_lines.join(winners, ["project", "run_id"], "left")
    status = F.coalesce("_new", "status").alias("status")
    return merged.select(*[status if c == "status" else c for c in ledger_lines.columns], "requested_at")


def _best_parts(lines: DataFrame, group_cols: list[str], extra_aggs: list) -> DataFrame:
    n = led.normalize(lines)
    eligible = (F.col("status") != "CRASH") & F.col("metric_value").isNotNull()
    row = F.struct("line_no", "run_id", "metric_value")
    return n.groupBy(*group_cols).agg(
        F.min("line_no").alias("first_line"),
        F.min_by("metric_direction", "line_no").alias("first_direction"),
        F.min_by(F.when(eligible, row), F.when(eligible, F.struct(-F.col("metric_value"), F.col("line_no")))).alias("hi"),
        F.min_by(F.when(eligible, row), F.when(eligible, F.struct(F.col("metric_value"), F.col("line_no")))).alias("lo"),
        F.count_if(eligible).alias("runs"),
        *extra_aggs,
    )


def live_best(lines: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep, per (project, benchmark), the best eligible line for either direction, plus the first line."""
    parts = _best_parts(lines, ["project", "benchmark"], [])
    q = (_writer(parts, checkpoint, once).outputMode("complete")
         .foreachBatch(_snapshot_writer(table)).start())
    _run(q, once)
    return q


def _resolve_direction(parts: DataFrame) -> DataFrame:
    directions = parts.groupBy("project").agg(F.min_by("first_direction", "first_line").alias("direction"))
    return parts.join(directions, "project")


def live_best_result(spark: SparkSession, table: str) -> DataFrame:
    parts = _resolve_direction(read_current(spark, table))
    best = F.when(F.col("direction") == "minimize", F.col("lo")).otherwise(F.col("hi"))
    return parts.where(F.col("runs") > 0).select(
        "project", "benchmark", best["line_no"].alias("line_no"), best["run_id"].alias("run_id"),
        best["metric_value"].alias("metric_value"), "runs")


def run_start(run_id_col: str = "run_id"):
    """Start time encoded in the first 15 characters of a run id (YYYYMMDD-HHMMSS, UTC)."""
    return F.try_to_timestamp(F.concat(F.substring(F.col(run_id_col), 1, 15), F.lit("+0000")),
                              F.lit("yyyyMMdd-HHmmssZ"))


def daily_activity(lines: DataFrame, table: str, checkpoint: str, once: bool = True,
                   watermark: str | None = None) -> StreamingQuery:
    """Daily tumbling windows by run start time per project.

    Without a watermark every late line still counts in its own day, at the
    price of keeping each (project, day) in state; a watermark bounds state
    but drops lines later than it.
    """
    timed = lines.withColumn("event_time", run_start())
    if watermark:
        timed = timed.withWatermark("event_time", watermark)
    n = led.normalize(timed)
    eligible = (F.col("status") != "CRASH") & F.col("metric_value").isNotNull()
    agg = n.groupBy("project", F.window("event_time", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "CRASH").alias("crashes"),
        F.max(F.when(eligible, F.col("metric_value"))).alias("hi"),
        F.min(F.when(eligible, F.col("metric_value"))).alias("lo"),
        F.sum(F.col("runtime_seconds") / 3600).alias("runtime_hours"),
        F.min("line_no").alias("first_line"),
        F.min_by("metric_direction", "line_no").alias("first_direction"),
    )
    q = (_writer(agg, checkpoint, once).outputMode("complete")
         .foreachBatch(_snapshot_writer(table)).start())
    _run(q, once)
    return q


def daily_activity_result(spark: SparkSession, table: str) -> DataFrame:
    parts = _resolve_direction(read_current(spark, table))
    best = F.when(F.col("direction") == "minimize", F.col("lo")).otherwise(F.col("hi"))
    # Daily windows start at midnight UTC, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int"))
    return parts.select("project", day.alias("day"), "runs", "crashes",
                        best.alias("best_metric"), "runtime_hours")
