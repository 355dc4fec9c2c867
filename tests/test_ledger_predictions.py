import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from furrow.operators import ledger, predictions
from furrow.operators.ordered import ordered_index, running_extreme

LEDGER_DDL = (
    "project string, line_no bigint, run_id string, commit string, benchmark string, approach string, "
    "metric_name string, metric_direction string, metric_value double, runtime_seconds double, status string, "
    "description string, snapshot string"
)


def _line(project, n, status, value, bench="smoke", direction="maximize"):
    return (project, n, f"2026010{n}-000000-abc", "abc", bench, "a", "balanced_accuracy", direction, value, 1.0,
            status, "d", "s")


def test_ledger_example(spark):
    df = spark.createDataFrame([
        _line("p", 1, "keep", 0.90), _line("p", 2, "discard", 0.95), _line("p", 3, "crash", math.nan),
        _line("p", 4, "ran", 0.92),
    ], LEDGER_DDL)
    s = {r["status"]: r for r in ledger.status_summary(df).collect()}
    assert s["KEEP"]["keep_rate"] == 0.5
    rb = [r["running_best"] for r in ledger.running_best(df).orderBy("line_no").collect()]
    assert rb == [0.90, 0.95, 0.95]
    best = ledger.best_runs(df).first()
    assert (best["metric_value"], best["eligible_runs"], best["total_runs"]) == (0.92, 2, 4)
    scan = ledger.ledger_scan(df).orderBy("line_no").collect()
    assert [r["run_index"] for r in scan] == [0, 1, 2, 3] and scan[2]["metric_value"] is None


def test_ordered_scans_match_windows_on_a_hot_group(spark):
    # Made-up rows: one group holds most rows, so it spans several range partitions.
    rows = [("hot" if i % 5 else f"g{i % 3}", i, float((i * 7919) % 1000)) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, o long, v double")
    got = ordered_index(df, ["g"], "o", "idx", partitions=7)
    w = Window.partitionBy("g").orderBy("o")
    expect = df.withColumn("idx", F.row_number().over(w) - 1)
    assert sorted(got.collect()) == sorted(expect.collect())
    got = running_extreme(df, ["g"], "o", "v", "m", "min", partitions=7)
    expect = df.withColumn("m", F.min("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(got.collect()) == sorted(expect.collect())


def test_update_status_rules(spark):
    led = spark.createDataFrame([_line("p", 1, "ran", 0.9), _line("p", 2, "ran", 0.8)], LEDGER_DDL)
    led = led.withColumn("run_id", F.when(F.col("line_no") == 2, F.lit("dup")).otherwise(F.col("run_id")))
    led = led.unionByName(led.where("line_no = 2").withColumn("line_no", F.lit(3)))
    rid = led.where("line_no = 1").first()["run_id"]
    reqs = spark.createDataFrame([
        ("p", rid, "keep", "2026-01-01 00:00:00", "2026-01-01 00:00:05"),
        ("p", rid, "discard", "2026-01-01 00:00:01", "2026-01-01 00:00:02"),
        ("p", rid, "archived", "2026-01-02 00:00:00", "2026-01-02 00:00:00"),
        ("p", "nope", "keep", "2026-01-02 00:00:00", "2026-01-02 00:00:00"),
        ("p", "dup", "keep", "2026-01-02 00:00:00", "2026-01-02 00:00:00"),
    ], "project string, run_id string, status string, requested_at string, received_at string").select(
        "project", "run_id", "status", F.col("requested_at").cast("timestamp"), F.col("received_at").cast("timestamp"))
    updated, rejected = ledger.update_status(led, reqs)
    got = {r["line_no"]: (r["status"], r["updated"]) for r in updated.collect()}
    assert got[1] == ("keep", True) and got[2] == ("ran", False)
    assert sorted(r["reason"] for r in rejected.collect()) == ["bad_status", "duplicate_run", "unknown_run"]


def test_prediction_contract_rules(spark):
    hold = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    # Made-up prediction files, one per contract rule.
    files = {
        "ok.csv": [["id", "Irrigation_Need"], ["1", "Low"], ["2", "High"], ["3", "Medium"]],
        "swapped.csv": [["Irrigation_Need", "id"], ["Low", "1"], ["High", "2"], ["Medium", "3"]],
        "dup.csv": [["id", "Irrigation_Need"], ["1", "Low"], ["1", "Low"], ["2", "Low"], ["3", "Low"]],
        "extra.csv": [["id", "Irrigation_Need"], ["1", "Low"], ["2", "Low"], ["3", "Low"], ["9", "Low"]],
        "junk_id.csv": [["id", "Irrigation_Need"], ["1", "Low"], ["2", "Low"], ["3", "Low"], ["x1", "Low"]],
        "missing.csv": [["id", "Irrigation_Need"], ["1", "Low"], ["2", None], ["3", "Low"]],
        "labels.csv": [["id", "Irrigation_Need"], ["1", "low"], ["2", "Low"], ["3", "Low"]],
        "header_only.csv": [["id", "Irrigation_Need"]],
    }
    lines = spark.createDataFrame(
        [(f, i, cells) for f, rows in files.items() for i, cells in enumerate(rows)],
        "file string, line_no long, cells array<string>")
    got = {r["file"]: r["status"] for r in predictions.contract_status(lines, hold).collect()}
    assert got == {"ok.csv": "ok", "swapped.csv": "columns", "dup.csv": "duplicate_ids", "extra.csv": "extra_ids",
                   "junk_id.csv": "extra_ids", "missing.csv": "missing_ids", "labels.csv": "unknown_labels",
                   "header_only.csv": "missing_ids"}
    parsed = {(r["file"], r["line_no"]): r for r in predictions.parse_lines(lines).collect()}
    assert parsed[("swapped.csv", 1)]["id"] == 1 and parsed[("swapped.csv", 1)]["label"] == "Low"
    assert parsed[("junk_id.csv", 4)]["id"] is None


def test_glob_matching_agrees_with_python_glob(spark):
    import glob
    import re

    from furrow.plans.jobs import matching_files

    paths = ["artifacts/a.csv", "artifacts/run1/p.csv", "artifacts/run1/deep/p.csv", "artifacts/run12/p.csv",
             "artifacts/.hidden.csv", "artifacts/a+b (1).csv", "artifactsX/a.csv", "other/artifacts/a.csv",
             "artifacts/a.csv.bak", "top.csv", "artifacts/run1/p.txt"]
    lines = spark.createDataFrame([(p, 0, ["id"]) for p in paths], "file string, line_no bigint, cells array<string>")
    for pattern in ["artifacts/**/*.csv", "artifacts/*.csv", "**/*.csv", "artifacts/run?/*.csv", "*.csv",
                    "artifacts/**", "artifacts/a+b (1).csv"]:
        rx = glob.translate(pattern, recursive=True, include_hidden=True)
        want = sorted(p for p in paths if re.fullmatch(rx, p))
        got = sorted(r.file for r in matching_files(lines, pattern).collect())
        assert got == want, pattern
