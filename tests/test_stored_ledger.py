from furrow.plans import jobs
from furrow.sources.sinks import read_current
from furrow.sources.summaries import ledger_lines


def test_stored_ledger_keeps_every_column(spark, sf0001, tmp_path):
    before = spark.read.parquet(f"{sf0001}/run_ledger.parquet")
    found = jobs.ledger_update_status(spark, sf0001, str(tmp_path))
    assert found.columns == ["project", "line_no", "run_id", "status", "updated"]
    after = read_current(spark, f"{tmp_path}/ledger")
    assert after.columns == [*before.columns, "updated"]
    same = [c for c in before.columns if c != "status"]
    assert after.select(same).exceptAll(before.select(same)).isEmpty() and after.count() == before.count()


def test_missing_runtime_stays_missing(spark):
    columns = ["project", "run_id", "commit", "benchmark", "approach", "metric_name", "metric_direction", "status"]
    columns += ["description", "path"]
    schema = ", ".join(f"{c} string" for c in columns) + ", metric_value double, runtime_seconds double"
    rows = [("x",) * len(columns) + (0.5, None), ("x",) * len(columns) + (0.5, 2.0)]
    found = ledger_lines(spark.createDataFrame(rows, schema)).collect()
    assert [r["runtime_seconds"] for r in found] == [None, "2.0"]
