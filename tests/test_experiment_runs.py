"""Runs that share a folder, stored benchmarks and what happens when a run stops or fails."""

import pytest
from pyspark.sql import functions as F

from furrow import presets
from furrow.functions.hashing import in_holdout
from furrow.operators import ledger, predictions, splits
from furrow.plans import experiment, jobs, reports
from furrow.sources.prediction_files import read_prediction_files
from furrow.sources.sinks import read_appended, read_current, versions, write_table
from furrow.sources.summaries import parse_summaries
from furrow.streaming import ledger as streams


def _everything_low(monkeypatch):
    """Replace the training by a constant answer, so that only the run around it is tested."""
    monkeypatch.setattr(experiment, "calibrate", lambda *a, **k: None)
    monkeypatch.setattr(experiment, "fit_blend_models", lambda *a, **k: None)
    monkeypatch.setattr(experiment, "blend_inputs", lambda model, rows: rows.select(presets.ID).distinct())
    monkeypatch.setattr(experiment, "blended_labels",
                        lambda rows, cal: rows.withColumn(presets.TARGET, F.lit("Low")))


def test_runs_in_one_folder_share_a_split_and_log_a_line_each(spark, sf001, tmp_path, monkeypatch):
    _everything_low(monkeypatch)
    out = str(tmp_path / "runs")
    for _ in range(2):
        row = jobs.evaluate_run(spark, sf001, out).first()
        assert (row["status"], row["metric_value"]) == ("ran", 0.333333)

    def fail(*args, **kwargs):
        raise ValueError("no model")

    monkeypatch.setattr(experiment, "fit_blend_models", fail)
    with pytest.raises(RuntimeError, match="no model"):
        jobs.evaluate_run(spark, sf001, out)
    assert versions(spark, f"{out}/split") == [0]
    lines = read_appended(spark, f"{out}/ledger").collect()
    assert sorted(r["status"] for r in lines) == ["crash", "ran", "ran"]


def test_a_stopped_benchmark_is_replaced_by_the_next_run(spark, sf001, tmp_path):
    out = str(tmp_path / "benchmark")
    field = jobs._t(spark, sf001, "field_train")
    splits.benchmark_split_table(field).write.parquet(f"{out}/_staging-stopped/split")  # stopped before the spec
    with pytest.raises(FileNotFoundError):
        reports.read_benchmark(spark, out)
    assert reports.benchmark_init(spark, field, out).first()["valid_rows"] > 0
    with pytest.raises(FileExistsError):
        reports.benchmark_init(spark, field, out)


def test_stored_benchmark_reads_back_equal(spark, sf001, tmp_path):
    rows = jobs.split_store_roundtrip(spark, sf001, str(tmp_path / "store")).collect()
    assert [(r["attempt"], r["outcome"]) for r in rows] == [
        ("first", "written"), ("repeat", "refused"), ("forced", "written")]
    assert all(r["differing_rows"] == 0 and r["spec_equal"] and r["rows"] > 0 for r in rows)


def test_files_are_ranked_on_the_chosen_part_of_a_split(spark):
    field = spark.createDataFrame([(1, "Low"), (2, "High"), (3, "Low")], "id long, Irrigation_Need string")
    split = spark.createDataFrame([(1, "valid", "valid"), (2, "valid", "unused"), (3, "train", "train")],
                                  "id long, benchmark_split string, smoke_split string")
    lines = spark.createDataFrame(
        [("small", 0, ["id", "Irrigation_Need"]), ("small", 1, ["1", "Low"]),
         ("whole", 0, ["id", "Irrigation_Need"]), ("whole", 1, ["1", "Low"]), ("whole", 2, ["2", "Low"])],
        "file string, line_no long, cells array<string>")

    def status(benchmark):
        board = predictions.benchmark_leaderboard(lines, field, split, benchmark)
        return {r["file"]: r["status"] for r in board.collect()}

    assert status("smoke") == {"small": "ok", "whole": "error: extra_ids"}
    assert status("full") == {"small": "error: missing_ids", "whole": "ok"}


def test_approaches_without_a_full_run_are_queued_by_their_smoke_result(spark):
    runs = [(1, "a", "smoke", 0.5, "ran"), (2, "b", "Smoke", 0.7, "keep"), (3, None, "smoke", 0.7, "ran"),
            (4, "c", "smoke", 0.9, "ran"), (5, "c", "full", 0.8, "ran"), (6, "a", "smoke", 0.95, "crash")]
    df = spark.createDataFrame(
        [("p", n, a, b, "maximize", v, s) for n, a, b, v, s in runs],
        "project string, line_no long, approach string, benchmark string, metric_direction string, "
        "metric_value double, status string")
    got = {r["approach"]: (r["best_smoke"], r["best_full"], r["full_runs"], r["queue_rank"])
           for r in ledger.smoke_confirmation(df).collect()}
    assert got == {"b": (0.7, None, 0, 1), None: (0.7, None, 0, 2), "a": (0.5, None, 0, 3), "c": (0.9, 0.8, 1, None)}


def test_declared_types_hold_for_text_formats(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path / "numbers"), fmt="csv", header="true")
    back = read_current(spark, str(tmp_path / "numbers"), fmt="csv", schema="id bigint", header="true")
    assert back.dtypes == [("id", "bigint")] and back.count() == 3


def test_run_ids_of_one_second_differ():
    assert experiment.run_id("abc", 1.0) != experiment.run_id("abc", 1.0)


def test_text_after_a_summary_makes_it_invalid(spark):
    # Made-up bodies: one whole object, and objects with something behind them.
    bodies = ['{"run_id": "1", "metrics": {"rows": 3}}\n', '{"run_id": "1"} x', '{"run_id": "1"}{"run_id": "2"}',
              '{"run_id": "1"},{"run_id": "2"}', '{"run_id": "1"}] x', '{"run_id": "1"}} x', '{"metric_value": NaN}']
    df = spark.createDataFrame([("p", str(n), b) for n, b in enumerate(bodies)], "project string, path string, body string")
    valid = [r["valid"] for r in parse_summaries(df).orderBy("path").collect()]
    assert valid == [True, False, False, False, False, False, True]


def test_quotes_around_fields_are_removed(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,"Irrigation_Need"\n1,"Low"\n2,"a, ""b"""\n3,""\n')
    rows = read_prediction_files(spark, str(tmp_path / "a.csv")).orderBy("line_no").collect()
    assert [r["cells"] for r in rows] == [["id", "Irrigation_Need"], ["1", "Low"], ["2", 'a, "b"'], ["3", None]]


def test_days_are_utc_in_any_session_time_zone(spark, tmp_path):
    row = ("p", 1, "20260301-013000-abc", "smoke", "maximize", 0.5, 3600.0, "ran")
    columns = ("project string, line_no long, run_id string, benchmark string, metric_direction string, "
               "metric_value double, runtime_seconds double, status string")
    spark.createDataFrame([row], columns).write.parquet(str(tmp_path / "lines"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        source = streams.read_stream(spark, str(tmp_path / "lines"), columns)
        streams.daily_activity(source, str(tmp_path / "days"), str(tmp_path / "progress"))
        days = streams.daily_activity_result(spark, str(tmp_path / "days")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(str(r["day"]), r["runs"]) for r in days] == [("2026-03-01", 1)]


def test_streamed_status_requests_leave_a_whole_ledger(spark, sf0001, tmp_path):
    out = str(tmp_path / "requests")
    got = jobs.status_update_stream(spark, sf0001, out)
    stored = read_current(spark, f"{out}/ledger")
    assert set(stored.columns) == {*ledger.LEDGER_COLUMNS, "requested_at"}
    assert got.count() == stored.count() == jobs._t(spark, sf0001, "run_ledger").count()


def test_models_learn_from_a_stored_training_part(spark, tmp_path):
    rows = [(i, presets.LABELS[i % 3]) for i in range(300)]
    spark.createDataFrame(rows, f"{presets.ID} long, {presets.TARGET} string").write.parquet(str(tmp_path / "field"))
    field = spark.read.parquet(str(tmp_path / "field"))
    learn, stop = jobs._learning_rows(field)
    assert not set(field.inputFiles()) & {*learn.inputFiles(), *stop.inputFiles()}
    expected = {r[0] for r in field.where(~in_holdout(presets.ID)).select(presets.ID).collect()}
    assert {r[0] for r in learn.union(stop).collect()} == expected
    assert not learn.join(stop, presets.ID).count()
