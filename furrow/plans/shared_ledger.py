"""One stored run ledger for many workers that append at the same time and change statuses later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.ledger import classify_requests, winning_requests
from furrow.plans.experiment import at_once
from furrow.sources.sinks import append_once, read_appended, update_matching, write_table
from furrow.sources.summaries import ledger_lines, parse_summaries, summary_rows

RUN = ("project", "run_id")


def lines_of_runs(summaries: DataFrame) -> DataFrame:
    """One ledger line a run; of several summaries of a run the one with the smallest path counts."""
    rows = summary_rows(parse_summaries(summaries))
    first = rows.groupBy(*RUN).agg(F.min_by(F.struct(*rows.columns), "path").alias("_r"))
    return ledger_lines(first.select("_r.*"))


def shared_ledger(summaries: DataFrame, requests: DataFrame, out: str, writers: int = 2) -> DataFrame:
    """All lines of the ledger below ``out`` after ``writers`` workers appended every run and requests were applied.

    Each run is stored once, whichever worker commits first.  Rejected requests are written with their reason, and
    stored files without a changed run stay as they are, so a repeated call changes nothing.
    """
    path = f"{out}/ledger"
    lines = lines_of_runs(summaries)
    at_once([lambda: append_once(lines, path, RUN) for _ in range(writers)])
    ledger = read_appended(lines.sparkSession, path)
    classified = classify_requests(ledger, requests)
    write_table(classified.where(F.col("reason").isNotNull()), f"{out}/rejected", force=True)
    winners = winning_requests(classified.where(F.col("reason").isNull())).select(
        *RUN, F.col("new_status").alias("status"))
    update_matching(winners, path, RUN)
    applied = winners.select(*RUN, F.lit(True).alias("_applied"))
    stored = read_appended(lines.sparkSession, path)
    return stored.join(applied, list(RUN), "left").select(
        *lines.columns, F.coalesce("_applied", F.lit(False)).alias("updated"))
