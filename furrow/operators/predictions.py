"""Prediction files: header-aware parsing, contract checks, scoring and the leaderboard.

Prediction files arrive as lines of cells: ``(file, line_no, cells)`` with
line 0 the header.  Cells are found by header name, never by position, so a
file with swapped or extra columns still maps correctly; the contract then
says whether the file is usable.  Scoring joins predictions to the holdout
truth on id (a shuffle join keyed by id, since both sides grow with the
data) and counts hits per file and class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow import presets
from furrow.operators import metrics
from furrow.operators.joins import lookup_join
from furrow.operators.parts import holdout_ids, id_truth, valid_label

INTEGER_TEXT = r"^-?[0-9]+$"
RULES = ("columns", "duplicate_ids", "extra_ids", "missing_ids", "unknown_labels")


def parse_lines(
    lines: DataFrame,
    id_name: str = presets.ID,
    label_name: str = presets.TARGET,
    expected_header: Sequence[str] = (presets.ID, presets.TARGET),
) -> DataFrame:
    """One row per data line (line_no > 0): file, line_no, id, label, header_ok."""
    headers = lines.where(F.col("line_no") == 0).select("file", F.col("cells").alias("_header"))
    data = lines.where(F.col("line_no") > 0)
    joined = lookup_join(data, headers, "file", "left")
    header = F.coalesce(F.col("_header"), F.array().cast("array<string>"))
    id_pos = F.array_position(header, id_name)
    label_pos = F.array_position(header, label_name)
    id_cell = F.when(id_pos > 0, F.try_element_at(F.col("cells"), id_pos.cast("int")))
    return joined.select(
        "file", "line_no",
        F.when(id_cell.rlike(INTEGER_TEXT), id_cell.try_cast("bigint")).alias("id"),
        F.when(label_pos > 0, F.try_element_at(F.col("cells"), label_pos.cast("int"))).alias("label"),
        (header == F.array(*[F.lit(h) for h in expected_header])).alias("header_ok"),
    )


def contract_status(
    lines: DataFrame,
    holdout: DataFrame,
    labels: Sequence[str] = presets.LABELS,
    id_col: str = presets.ID,
) -> DataFrame:
    """One row per file: file, status ('ok' or the first rule broken) and rows (data lines).

    ``holdout`` holds the distinct holdout ids in column ``id_col``.
    """
    parsed = parse_lines(lines)
    files = lines.groupBy("file").agg(
        F.count_if(F.col("line_no") > 0).alias("rows"),
        F.max(F.when(F.col("line_no") == 0, F.col("cells") == F.array(
            *[F.lit(h) for h in (presets.ID, presets.TARGET)]))).alias("_hdr"),
    )
    per_id = parsed.groupBy("file", "id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("label").alias("_nl"),
        F.count_if(F.col("label").isNotNull() & ~F.col("label").isin(*labels)).alias("_bad"),
    )
    marked = per_id.join(holdout.select(F.col(id_col).alias("id"), F.lit(True).alias("_in")), "id", "left")
    per_file = marked.groupBy("file").agg(
        F.max(F.when(F.col("id").isNotNull(), F.col("_n"))).alias("_maxn"),
        F.count_if(F.col("id").isNull() | F.col("_in").isNull()).alias("_extra"),
        F.count_if(F.col("_in") & (F.col("_nl") > 0)).alias("_present"),
        F.sum("_bad").alias("_bad"),
    )
    total = holdout.agg(F.count(F.lit(1)).alias("_holdout"))
    j = files.join(per_file, "file", "left").crossJoin(F.broadcast(total))
    status = (
        F.when(~F.coalesce(F.col("_hdr"), F.lit(False)), F.lit("columns"))
        .when(F.coalesce(F.col("_maxn"), F.lit(0)) > 1, F.lit("duplicate_ids"))
        .when(F.coalesce(F.col("_extra"), F.lit(0)) > 0, F.lit("extra_ids"))
        .when(F.coalesce(F.col("_present"), F.lit(0)) < F.col("_holdout"), F.lit("missing_ids"))
        .when(F.coalesce(F.col("_bad"), F.lit(0)) > 0, F.lit("unknown_labels"))
        .otherwise(F.lit("ok"))
    )
    return j.select("file", status.alias("status"), "rows")


def scored_lines(lines: DataFrame, status: DataFrame, truth: DataFrame) -> DataFrame:
    """(file, truth, pred) for the data lines of ok files whose id has a truth."""
    ok = status.where(F.col("status") == "ok").select("file")
    parsed = parse_lines(lines).join(ok, "file", "left_semi")
    return parsed.join(truth, "id", "inner").select("file", "truth", F.col("label").alias("pred"))


SPLIT_COLUMNS = {"full": "benchmark_split", "smoke": "smoke_split"}


class Holdout:
    """The ids that predictions are scored on and their truths: the hash holdout, or ``ids`` where given."""

    def __init__(self, field_train: DataFrame, fraction: float = presets.HOLDOUT_FRACTION,
                 ids: DataFrame | None = None):
        self.ids = holdout_ids(field_train, fraction=fraction) if ids is None else ids
        self.truth = id_truth(field_train).join(self.ids, presets.ID, "left_semi")


def file_accuracy(lines: DataFrame, hold: Holdout) -> DataFrame:
    status = contract_status(lines, hold.ids)
    return metrics.accuracy(scored_lines(lines, status, hold.truth), ["file"])


def file_balanced_accuracy(lines: DataFrame, hold: Holdout) -> DataFrame:
    status = contract_status(lines, hold.ids)
    return metrics.recall_summary(scored_lines(lines, status, hold.truth), ["file"]).select(
        "file", "balanced_accuracy")


def file_class_report(lines: DataFrame, hold: Holdout) -> DataFrame:
    status = contract_status(lines, hold.ids)
    return metrics.class_report(scored_lines(lines, status, hold.truth), ["file"])


def file_confusion_counts(lines: DataFrame, hold: Holdout) -> DataFrame:
    status = contract_status(lines, hold.ids)
    ok = status.where(F.col("status") == "ok").select("file")
    scored = scored_lines(lines, status, hold.truth)
    counts = scored.groupBy("file", "truth", F.col("pred").alias("predicted")).agg(F.count(F.lit(1)).alias("ids"))
    grid = ok.select("file", F.inline(F.array(*[
        F.struct(F.lit(a).alias("truth"), F.lit(b).alias("predicted"))
        for a in presets.LABELS for b in presets.LABELS
    ])))
    return grid.join(counts, ["file", "truth", "predicted"], "left").select(
        "file", "truth", "predicted", F.coalesce("ids", F.lit(0)).cast("long").alias("ids"))


def error_slices(lines: DataFrame, field_train: DataFrame, columns: Sequence[str] = presets.CATEGORICALS) -> DataFrame:
    """Where each usable file misses which class: ids, hits and recall by (file, column, level, true label).

    ``file_recall`` is the file's recall of that label over all levels.  Only holdout ids whose rows are all alike are
    scored; NULL is a level of its own.  Hits are counted before the shuffle, so the result grows with the levels.
    """
    ids = holdout_ids(field_train)
    row = F.struct(*columns, presets.TARGET, *[c for c in field_train.columns if c not in (*columns, presets.TARGET)])
    truth = field_train.join(ids, presets.ID, "left_semi").groupBy(presets.ID).agg(
        F.min(row).alias("_row"), F.max(row).alias("_hi"))
    truth = truth.where(F.col("_row").eqNullSafe(F.col("_hi")) & valid_label(F.col("_row")[presets.TARGET]))
    ok = contract_status(lines, ids).where("status = 'ok'").select("file")
    parsed = parse_lines(lines).join(ok, "file", "left_semi").join(truth.drop("_hi"), "id")
    label = F.col("_row")[presets.TARGET]
    cells = parsed.select("file", label.alias("truth"), F.coalesce(F.col("label") == label, F.lit(False)).alias("hit"),
                          F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col("_row")[c].alias("level"))
                                             for c in columns])))
    counts = cells.groupBy("file", "column", "level", F.col("truth").alias("label")).agg(
        F.count(F.lit(1)).alias("ids"), F.count_if("hit").alias("correct"))
    whole = counts.groupBy("file", "column", "label").agg((F.sum("correct") / F.sum("ids")).alias("file_recall"))
    return counts.join(whole, ["file", "column", "label"]).select(
        "file", "column", "level", "label", "ids", "correct", (F.col("correct") / F.col("ids")).alias("recall"),
        "file_recall")


def _rounded_summary(scored: DataFrame) -> DataFrame:
    s = metrics.recall_summary(scored, ["file"])
    return s.select("file", "rows", *[F.round(c, 6).alias(c) for c in
                                      ("balanced_accuracy", "recall_low", "recall_medium", "recall_high")])


def score_file(lines: DataFrame, hold: Holdout, file: str, benchmark: str = "full") -> DataFrame:
    """Contract, then balanced accuracy and class recalls of one file; fails naming the broken rule."""
    one = lines.where(F.col("file") == file)
    status = contract_status(one, hold.ids)
    got = status.collect()
    if not got:
        raise ValueError(f"no lines for prediction file {file}")
    if got[0]["status"] != "ok":
        raise ValueError(f"prediction file {file} breaks the contract: {got[0]['status']}")
    s = _rounded_summary(scored_lines(one, status, hold.truth))
    return s.select(F.lit(benchmark).alias("benchmark"), "rows", "balanced_accuracy", "recall_low",
                    "recall_medium", "recall_high")


def benchmark_leaderboard(lines: DataFrame, field_train: DataFrame, split: DataFrame, benchmark: str) -> DataFrame:
    """The leaderboard of prediction files on the valid part of a stored split, 'full' or 'smoke'."""
    ids = split.where(F.col(SPLIT_COLUMNS[benchmark]) == "valid").select(presets.ID)
    return leaderboard(lines, Holdout(field_train, ids=ids), benchmark)


def leaderboard(lines: DataFrame, hold: Holdout, benchmark: str = "full") -> DataFrame:
    """Every file ranked: errors (status 'error: <rule>') first, then by balanced accuracy, then file."""
    status = contract_status(lines, hold.ids)
    summary = _rounded_summary(scored_lines(lines, status, hold.truth))
    j = status.drop("rows").join(summary, "file", "left")
    is_ok = F.col("status") == "ok"
    out = j.select(
        "file",
        F.when(is_ok, F.lit("ok")).otherwise(F.concat(F.lit("error: "), F.col("status"))).alias("status"),
        F.lit(benchmark).alias("benchmark"),
        *[F.when(is_ok, F.coalesce(F.col(c), F.lit(0) if c == "rows" else F.lit(None))).alias(c)
          for c in ("rows", "balanced_accuracy", "recall_low", "recall_medium", "recall_high")],
    )
    # One row per file: the ranking window sees only the per-file summary.
    order = Window.orderBy(F.col("status").asc(), F.col("balanced_accuracy").desc_nulls_last(), F.col("file").asc())
    return out.select(F.row_number().over(order).alias("rank"), *out.columns)
