"""Run-ledger analytics: normalised lines, status counts, best runs, running best and recent runs.

A ledger holds one line per finished experiment run of many projects.  The
line number orders a project's lines.  Best-run questions are answered with
aggregates (``min_by`` over a direction-aware sort key), which combine
partially before the shuffle, so a project holding most of the lines does
not funnel through one task.  Top-k lists use ``row_number() <= k``, which
Spark plans as a per-partition group limit ahead of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators.joins import lookup_join
from furrow.operators.ordered import ordered_index, running_extreme

LEDGER_COLUMNS = (
    "project", "line_no", "run_id", "commit", "benchmark", "approach", "metric_name", "metric_direction",
    "metric_value", "runtime_seconds", "status", "description", "snapshot",
)
VALID_STATUSES = ("ran", "keep", "discard", "crash")


def normalize(ledger: DataFrame) -> DataFrame:
    """Status upper-cased; benchmark and direction lower-cased (no trimming); NaN metric to NULL."""
    mv = F.col("metric_value")
    return ledger.withColumns({
        "status": F.upper("status"),
        "benchmark": F.lower("benchmark"),
        "metric_direction": F.lower("metric_direction"),
        "metric_value": F.when(~F.isnan(mv), mv),
    })


def project_directions(lines: DataFrame) -> DataFrame:
    """project, direction: the normalised direction of the project's line with the smallest line_no."""
    return lines.groupBy("project").agg(F.min_by("metric_direction", "line_no").alias("direction"))


def with_direction(lines: DataFrame) -> DataFrame:
    return lookup_join(lines, project_directions(lines), "project", "left")


def sort_key(direction: Column | str = "direction", value: Column | str = "metric_value") -> Column:
    """Smaller is better: -value when maximising, value when minimising."""
    d = F.col(direction) if isinstance(direction, str) else direction
    v = F.col(value) if isinstance(value, str) else value
    return F.when(d == "minimize", v).otherwise(-v)


def ledger_scan(ledger: DataFrame) -> DataFrame:
    """Normalised lines with run_index, the 0-based position of the line in its project by line_no."""
    lines = normalize(ledger)
    indexed = ordered_index(lines, ["project"], "line_no", "run_index")
    return indexed.select("project", "line_no", "run_index", *[c for c in LEDGER_COLUMNS if c not in ("project", "line_no")])


def status_summary(ledger: DataFrame) -> DataFrame:
    """project, status, runs and the project's keep rate KEEP / (KEEP + DISCARD)."""
    lines = normalize(ledger)
    counts = lines.groupBy("project", "status").agg(F.count(F.lit(1)).alias("runs"))
    rates = counts.groupBy("project").agg(
        F.sum(F.when(F.col("status") == "KEEP", F.col("runs"))).alias("_k"),
        F.sum(F.when(F.col("status").isin("KEEP", "DISCARD"), F.col("runs"))).alias("_kd"),
    ).select("project", F.when(F.col("_kd") > 0, F.coalesce("_k", F.lit(0)) / F.col("_kd")).alias("keep_rate"))
    return counts.join(rates, "project", "left").select("project", "status", "runs", "keep_rate")


def running_best(ledger: DataFrame) -> DataFrame:
    """Per non-crash line, the best metric so far within (project, benchmark) by line_no."""
    lines = with_direction(normalize(ledger)).where(F.col("status") != "CRASH")
    keyed = lines.withColumn("_key", sort_key())
    out = running_extreme(keyed, ["project", "benchmark"], "line_no", "_key", "_best_key", "min")
    best = F.when(F.col("direction") == "minimize", F.col("_best_key")).otherwise(-F.col("_best_key"))
    return out.select("project", "benchmark", "line_no", "run_id", "metric_value", best.alias("running_best"))


def with_eligibility(ledger: DataFrame, preferred: Sequence[str] = ("KEEP", "RAN")) -> DataFrame:
    """Normalised lines with their project's ``direction`` and ``_e``, whether the line may be a best run.

    Eligible: status in ``preferred``, or, in a project without any such
    line, any status but CRASH; the metric must be present.
    """
    lines = with_direction(normalize(ledger))
    has_pref = lines.groupBy("project").agg(F.bool_or(F.col("status").isin(*preferred)).alias("_pref"))
    lines = lookup_join(lines, has_pref, "project", "left")
    eligible = (
        F.when(F.col("_pref"), F.col("status").isin(*preferred)).otherwise(F.col("status") != "CRASH")
        & F.col("metric_value").isNotNull()
    )
    return lines.withColumn("_e", eligible)


def best_runs(ledger: DataFrame, preferred: Sequence[str] = ("KEEP", "RAN")) -> DataFrame:
    """Best eligible line per (project, benchmark) with eligible and total line counts."""
    lines = with_eligibility(ledger, preferred)
    row = F.struct("line_no", "run_id", "approach", "status", "metric_value")
    agg = lines.groupBy("project", "benchmark").agg(
        F.min_by(F.when(F.col("_e"), row), F.when(F.col("_e"), F.struct(sort_key(), F.col("line_no")))).alias("_best"),
        F.count_if("_e").alias("eligible_runs"),
        F.count(F.lit(1)).alias("total_runs"),
    )
    return agg.where(F.col("eligible_runs") > 0).select(
        "project", "benchmark", "_best.line_no", "_best.run_id", "_best.approach", "_best.status",
        "_best.metric_value", "eligible_runs", "total_runs")


def smoke_confirmation(ledger: DataFrame) -> DataFrame:
    """Best smoke and full results of each approach, and a queue of those that still need a full run.

    ``queue_rank`` orders a project's approaches without a full run by their
    best smoke result, ties by name, runs without an approach last.
    """
    lines = with_eligibility(ledger).where(F.col("_e") & F.col("benchmark").isin("smoke", "full"))

    def best(benchmark: str) -> Column:
        value = F.when(F.col("benchmark") == benchmark, F.col("metric_value"))
        return F.when(F.first("direction") == "minimize", F.min(value)).otherwise(F.max(value))

    found = lines.groupBy("project", "approach").agg(
        best("smoke").alias("best_smoke"), best("full").alias("best_full"),
        F.count_if(F.col("benchmark") == "smoke").alias("smoke_runs"),
        F.count_if(F.col("benchmark") == "full").alias("full_runs"),
        F.first("direction").alias("direction"),
    )
    waiting = F.col("full_runs") == 0
    # The window holds one row per approach, not per run.
    order = Window.partitionBy("project", waiting).orderBy(
        sort_key(value="best_smoke").asc(), F.col("approach").asc_nulls_last())
    return found.withColumn("queue_rank", F.when(waiting, F.row_number().over(order))).drop("direction")


def top_runs(ledger: DataFrame, k: int = 5, statuses: Sequence[str] = ("KEEP", "RAN")) -> DataFrame:
    """The k best lines with status in ``statuses`` per project, ties to the smaller line_no."""
    lines = with_direction(normalize(ledger)).where(
        F.col("status").isin(*statuses) & F.col("metric_value").isNotNull())
    w = Window.partitionBy("project").orderBy(sort_key(), F.col("line_no"))
    ranked = lines.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("project", F.col("rank").cast("int"), "line_no", "run_id", "benchmark", "approach",
                         "metric_value", "description")


def recent_runs(ledger: DataFrame, avoid_k: int = 8, recent_k: int = 10,
                avoid_statuses: Sequence[str] = ("DISCARD", "CRASH")) -> DataFrame:
    """Per project: 'avoid' (latest discarded or crashed lines) and 'recent' (latest lines of any status)."""
    lines = normalize(ledger)
    w = Window.partitionBy("project").orderBy(F.col("line_no").desc())
    cols = ["project", "list", F.col("rank").cast("int").alias("rank"), "line_no", "run_id", "status", "metric_value"]
    avoid = (lines.where(F.col("status").isin(*avoid_statuses)).withColumn("rank", F.row_number().over(w))
             .where(F.col("rank") <= avoid_k).withColumn("list", F.lit("avoid")).select(*cols))
    recent = (lines.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= recent_k)
              .withColumn("list", F.lit("recent")).select(*cols))
    return avoid.unionByName(recent)


def classify_requests(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests with ``reason``: NULL when valid, else bad_status, unknown_run or duplicate_run."""
    lines_per_run = ledger.groupBy("project", "run_id").agg(F.count(F.lit(1)).alias("_lines"))
    j = requests.join(lines_per_run, ["project", "run_id"], "left")
    reason = (
        F.when(~F.col("status").isin(*VALID_STATUSES), F.lit("bad_status"))
        .when(F.col("_lines").isNull(), F.lit("unknown_run"))
        .when(F.col("_lines") > 1, F.lit("duplicate_run"))
    )
    return j.withColumn("reason", reason).drop("_lines")


def winning_requests(valid: DataFrame, order: Sequence[str] = ("received_at", "requested_at")) -> DataFrame:
    """Per (project, run_id): the request latest by ``order`` (then status ascending)."""
    key = F.struct(*[-F.unix_micros(F.col(c)) for c in order], F.col("status"))
    return valid.groupBy("project", "run_id").agg(
        F.min_by(F.struct("status", *order), key).alias("_w")).select(
        "project", "run_id", F.col("_w.status").alias("new_status"), *[F.col(f"_w.{c}").alias(f"w_{c}") for c in order])


def update_status(ledger: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(whole ledger with the new statuses and ``updated``, rejected requests).

    Each valid request names exactly one line; the latest received wins.
    """
    classified = classify_requests(ledger, requests)
    winners = winning_requests(classified.where(F.col("reason").isNull()))
    updated = ledger.join(winners, ["project", "run_id"], "left").select(
        *[F.coalesce("new_status", "status").alias(c) if c == "status" else c for c in ledger.columns],
        F.col("new_status").isNotNull().alias("updated"),
    )
    rejected = classified.where(F.col("reason").isNotNull())
    return updated, rejected


NORMALIZED_LEDGER_SQL = """
WITH n AS (
  SELECT project, line_no, run_id, "commit", lower(benchmark) AS benchmark, approach, metric_name,
         lower(metric_direction) AS metric_direction,
         CASE WHEN isnan(metric_value) THEN NULL ELSE metric_value END AS metric_value,
         runtime_seconds, upper(status) AS status, description, snapshot
  FROM run_ledger
), d AS (
  SELECT project, arg_min(metric_direction, line_no) AS direction FROM n GROUP BY project
), k AS (
  SELECT n.*, d.direction,
         CASE WHEN d.direction = 'minimize' THEN metric_value ELSE -metric_value END AS sort_key
  FROM n JOIN d USING (project)
)"""

LEDGER_SCAN_SQL = NORMALIZED_LEDGER_SQL + """
SELECT project, line_no, (row_number() OVER (PARTITION BY project ORDER BY line_no) - 1)::BIGINT AS run_index,
       run_id, "commit", benchmark, approach, metric_name, metric_direction, metric_value, runtime_seconds, status,
       description, snapshot
FROM n
"""

STATUS_SUMMARY_SQL = NORMALIZED_LEDGER_SQL + """
SELECT project, status, count(*)::BIGINT AS runs,
       (SELECT CASE WHEN count_if(m.status IN ('KEEP', 'DISCARD')) > 0
                    THEN count_if(m.status = 'KEEP')::DOUBLE / count_if(m.status IN ('KEEP', 'DISCARD')) END
        FROM n m WHERE m.project = n.project) AS keep_rate
FROM n GROUP BY project, status
"""

RUNNING_BEST_SQL = NORMALIZED_LEDGER_SQL + """
SELECT project, benchmark, line_no, run_id, metric_value,
       CASE WHEN direction = 'minimize'
            THEN min(metric_value) OVER w ELSE max(metric_value) OVER w END AS running_best
FROM k WHERE status <> 'CRASH'
WINDOW w AS (PARTITION BY project, benchmark ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

BEST_RUN_SQL = NORMALIZED_LEDGER_SQL + """,
p AS (SELECT project, bool_or(status IN ('KEEP', 'RAN')) AS pref FROM n GROUP BY project),
e AS (
  SELECT k.*, (CASE WHEN p.pref THEN status IN ('KEEP', 'RAN') ELSE status <> 'CRASH' END)
              AND metric_value IS NOT NULL AS eligible
  FROM k JOIN p USING (project)
), r AS (
  SELECT e.*, row_number() OVER (PARTITION BY project, benchmark ORDER BY eligible DESC, sort_key, line_no) AS rn,
         count_if(eligible) OVER (PARTITION BY project, benchmark) AS eligible_runs,
         count(*) OVER (PARTITION BY project, benchmark) AS total_runs
  FROM e
)
SELECT project, benchmark, line_no, run_id, approach, status, metric_value, eligible_runs::BIGINT AS eligible_runs,
       total_runs::BIGINT AS total_runs
FROM r WHERE rn = 1 AND eligible_runs > 0
"""

TOP_RUNS_SQL = NORMALIZED_LEDGER_SQL + """
SELECT * FROM (
  SELECT project, (row_number() OVER (PARTITION BY project ORDER BY sort_key, line_no))::INTEGER AS rank,
         line_no, run_id, benchmark, approach, metric_value, description
  FROM k WHERE status IN ('KEEP', 'RAN') AND metric_value IS NOT NULL)
WHERE rank <= 5
"""

RECENT_RUNS_SQL = NORMALIZED_LEDGER_SQL + """
SELECT * FROM (
  SELECT project, 'avoid' AS list, (row_number() OVER (PARTITION BY project ORDER BY line_no DESC))::INTEGER AS rank,
         line_no, run_id, status, metric_value
  FROM n WHERE status IN ('DISCARD', 'CRASH'))
WHERE rank <= 8
UNION ALL
SELECT * FROM (
  SELECT project, 'recent' AS list, (row_number() OVER (PARTITION BY project ORDER BY line_no DESC))::INTEGER AS rank,
         line_no, run_id, status, metric_value
  FROM n)
WHERE rank <= 10
"""
