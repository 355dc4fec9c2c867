import os

import pytest
from pyspark.sql import functions as F

from furrow import presets
from furrow.operators import splits
from furrow.plans.experiment import at_once
from furrow.plans.reports import benchmark_init, benchmark_spec, read_benchmark, store_benchmark
from furrow.sources.sinks import (
    append_once,
    read_appended,
    read_current,
    sorted_csv,
    table_files,
    update_matching,
    versions,
    write_table,
)


def _field_rows(spark, n=300):
    labels = ["Low", "Low", "Medium", "High"]
    rows = [(i, labels[i % 4], float(i)) for i in range(n)]
    # odd rows: a repeated id, a missing label and a label outside the class list
    rows += [(7, "High", 1.0), (n + 1, None, 2.0), (n + 2, "Unknown", 3.0)]
    return spark.createDataFrame(rows, f"{presets.ID} long, {presets.TARGET} string, Soil_Moisture double")


def test_write_table_versions_and_refusal(spark, tmp_path):
    path = str(tmp_path / "t")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert write_table(first, path).endswith("v=0")
    with pytest.raises(FileExistsError):
        write_table(first, path)
    second = spark.createDataFrame([(3, "c")], "k int, v string")
    assert write_table(second, path, force=True).endswith("v=1")
    assert versions(spark, path) == [0, 1]
    assert [tuple(r) for r in read_current(spark, path).collect()] == [(3, "c")]
    assert not [n for n in os.listdir(path) if n.startswith("_staging")]


def test_append_once_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "ledger")
    rows = spark.createDataFrame([("p", 1, 0.5), ("p", 1, 0.6), ("p", 2, 0.7)], "project string, run_id int, s double")
    assert append_once(rows, path, ["project", "run_id"]).count() == 2
    assert append_once(rows, path, ["project", "run_id"]).count() == 0
    more = spark.createDataFrame([("p", 2, 0.9), ("q", 1, 0.1)], "project string, run_id int, s double")
    added = append_once(more, path, ["project", "run_id"]).collect()
    assert [(r.project, r.run_id) for r in added] == [("q", 1)]
    stored = read_appended(spark, path)
    assert stored.count() == 3
    assert stored.groupBy("project", "run_id").count().where("count > 1").count() == 0


def test_sorted_csv_keeps_order_and_blanks(spark, tmp_path):
    path = str(tmp_path / "sub")
    rows = [(i, f" v{i} " if i % 5 == 0 else f"v{i}") for i in range(200)]
    df = spark.createDataFrame(rows, "id int, v string").repartition(7)
    out = sorted_csv(df, path, "id")
    parts = sorted(n for n in os.listdir(out) if n.endswith(".csv"))
    read_back = []
    for name in parts:
        with open(os.path.join(out, name)) as f:
            lines = f.read().splitlines()
        assert lines[0] == "id,v"
        read_back += [line.split(",", 1) for line in lines[1:]]
    assert [int(i) for i, _ in read_back] == list(range(200))
    assert read_back[5][1] == " v5 "


def test_benchmark_init_round_trip(spark, tmp_path):
    out = str(tmp_path / "bench")
    field = _field_rows(spark)
    summary = benchmark_init(spark, field, out).collect()[0]
    stored, spec_table = read_benchmark(spark, out)
    expected = splits.benchmark_split_table(field)
    # Parquet reads every column back as nullable, so names and types are compared
    assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in expected.schema]
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0
    ids = [r[presets.ID] for r in stored.select(presets.ID).collect()]
    assert ids == sorted(ids)
    # id 7 carries two different rows, so it is left out with the unlabelled and unknown-label rows
    assert 7 not in ids
    assert summary.rows == stored.count() == 299
    valid = expected.where(F.col("benchmark_split") == "valid").count()
    assert summary.valid_rows == stored.where(F.col("benchmark_split") == "valid").count() == valid
    spec = spec_table.collect()[0]
    assert spec.target == presets.TARGET and list(spec.labels) == list(presets.LABELS)
    with pytest.raises(FileExistsError):
        benchmark_init(spark, field, out)
    benchmark_init(spark, field, out, force=True)
    assert versions(spark, out) == [0, 1]


def test_jobs_that_append_at_once_store_each_key_once(spark, tmp_path):
    path = str(tmp_path / "ledger")
    rows = spark.createDataFrame([("p", str(i)) for i in range(40)] + [("p", None)], "project string, run_id string")
    added = at_once([lambda: append_once(rows, path, ["project", "run_id"]).count() for _ in range(4)])
    assert sorted(added) == [0, 0, 0, 41]
    halves = [rows.where("run_id < '2'"), rows.unionByName(spark.createDataFrame([("q", "1")], rows.schema))]
    assert sorted(at_once([lambda h=h: append_once(h, path, ["project", "run_id"]).count() for h in halves])) == [0, 1]
    assert sorted(r["run_id"] or "" for r in read_appended(spark, path).where("project = 'p'").collect()) == sorted(
        [""] + [str(i) for i in range(40)])


def test_updates_rewrite_only_files_that_change(spark, tmp_path):
    path, schema = str(tmp_path / "ledger"), "k string, status string, n int"
    for part in ([("a", "ran", 1), (None, "ran", 2)], [("b", "ran", 3)], [("c", None, 4)]):
        append_once(spark.createDataFrame(part, schema), path, ["k"])
    _, before = table_files(spark, path)
    changes = spark.createDataFrame([(None, "keep"), ("b", "ran"), ("c", None), ("z", "keep")], "k string, status string")
    assert update_matching(changes, path, ["k"]) == 1  # only the first file holds a row that gets another value
    commits, after = table_files(spark, path)
    assert len(set(before) & set(after)) == len(before) - 1
    rows = {(r["k"], r["status"], r["n"]) for r in read_appended(spark, path).collect()}
    assert rows == {("a", "ran", 1), (None, "keep", 2), ("b", "ran", 3), ("c", None, 4)}
    assert update_matching(changes, path, ["k"]) == 0 and table_files(spark, path)[0] == commits


def test_only_one_of_two_benchmarks_written_at_once_is_kept(spark, tmp_path):
    out, spec = str(tmp_path / "bench"), benchmark_spec(spark)

    def store(first):
        try:
            store_benchmark(spark.range(first, first + 3), spec, out)
            return [first, first + 1, first + 2]
        except FileExistsError:
            return []

    written = at_once([lambda n=n: store(n) for n in (0, 10)])
    assert sorted(map(len, written)) == [0, 3] and versions(spark, out) == [0]
    assert sorted(r["id"] for r in read_benchmark(spark, out)[0].collect()) == max(written)
