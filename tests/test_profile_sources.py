import json

import pytest

from furrow.operators import profile
from furrow.sources.summaries import ledger_lines, parse_summaries, run_summary_ingest, summary_rows


def test_duplicates_and_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None), (3, "b"), (None, "c")],
                               "id long, v string")
    d = profile.duplicate_rows(df, "t").first()
    assert (d["rows"], d["duplicate_rows"]) == (7, 5)
    k = profile.key_uniqueness(df, "t").first()
    assert (k["rows"], k["distinct_ids"], k["unique"]) == (7, 4, False)
    nulls = {r["column"]: r["nulls"] for r in profile.null_counts(df, "t").collect()}
    assert nulls == {"id": 1, "v": 2}


def test_id_alignment_multisets(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "id long")
    b = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    r = profile.id_multiset_difference(a, b).first()
    assert (r["a_only"], r["b_only"]) == (1, 1)


def test_roles(spark):
    tr = spark.createDataFrame([(1, 2.0, "x", "Low")], "id long, m double, c string, y string")
    te = spark.createDataFrame([(2, 2.0, "x")], "id long, m double, c string")
    sa = spark.createDataFrame([(2, "Low")], "id long, y string")
    roles = profile.infer_roles(tr, te, sa)
    assert roles["id"] == "id" and roles["target"] == "y"
    assert roles["roles"] == {"id": "id", "m": "numeric", "c": "categorical", "y": "target"}


def test_summary_parsing(spark):
    good = {"run_id": "20260101-000000-abc", "commit": "abc", "metric_value": 0.5, "runtime_seconds": 12.25,
            "status": "ran", "description": " two\twords ", "metrics": {"rows": 10, "balanced_accuracy": 0.5}}
    bodies = [
        ("p", "history/a/summary.json", json.dumps(good, indent=2)),
        ("p", "history/b/summary.json", '{"run_id": "b", "metric_value": NaN}'),
        ("p", "history/c/summary.json", '{"run_id": "c", "metric'),  # made-up cut-off body
    ]
    df = spark.createDataFrame(bodies, "project string, path string, body string")
    rows, bad = run_summary_ingest(df)
    got = {r["path"]: r for r in rows.collect()}
    assert set(got) == {"history/a/summary.json", "history/b/summary.json"}
    assert got["history/b/summary.json"]["metric_value"] is None
    assert got["history/a/summary.json"]["rows"] == 10
    assert [r["path"] for r in bad.collect()] == ["history/c/summary.json"]
    line = {r["run_id"]: r for r in ledger_lines(summary_rows(parse_summaries(df))).collect()}
    a = line["20260101-000000-abc"]
    assert (a["metric_value"], a["description"], a["snapshot"]) == ("0.500000", "two words", "history/a")
    assert line["b"]["metric_value"] == "nan"


def test_summary_syntax_is_judged_apart_from_types(spark):
    bodies = {  # made-up bodies
        "break": '\n {"run_id": "1"}', "whole": '{"metrics": {"rows": 10.0}}', "text": '{"metric_value": "0.5"}',
        "other": '{"metrics": [1], "working_tree_dirty": "x", "metric_value": {"a": 1}}',
        "quotes": "{'run_id': '1'}", "list": '[{"run_id": "1"}]', "after": '{"run_id": "1"} x', "empty": "", "null": None,
    }
    df = spark.createDataFrame([("p", k, b) for k, b in bodies.items()], "project string, path string, body string")
    rows, bad = run_summary_ingest(df)
    got = {r["path"]: r for r in rows.collect()}
    assert set(got) == {"break", "whole", "text", "other"}
    assert (got["break"]["run_id"], got["whole"]["rows"], got["text"]["metric_value"]) == ("1", 10, 0.5)
    assert got["other"]["metric_value"] is None and got["other"]["working_tree_dirty"] is None
    assert {r["path"] for r in bad.collect()} == {"quotes", "list", "after", "empty", "null"}


def test_csv_declared_reader(spark, tmp_path):
    from pyspark.sql.types import StructType

    from furrow.sources.bundle import read_csv_bundle, read_csv_declared

    schema = StructType.fromDDL("id bigint, x double, c string")
    (tmp_path / "t.csv").write_text("id,x,c\n1,0.5,a\n2,,b\n3,1e-3,\n")
    rows = sorted(tuple(r) for r in read_csv_declared(spark, str(tmp_path / "t.csv"), schema).collect())
    assert rows == [(1, 0.5, "a"), (2, None, "b"), (3, 0.001, None)]

    (tmp_path / "bad.csv").write_text("id,x,c\n1,not-a-number,a\n")
    with pytest.raises(Exception):
        read_csv_declared(spark, str(tmp_path / "bad.csv"), schema).collect()

    (tmp_path / "renamed.csv").write_text("id,y,c\n1,0.5,a\n")
    with pytest.raises(Exception):
        read_csv_declared(spark, str(tmp_path / "renamed.csv"), schema).collect()

    with pytest.raises(FileNotFoundError):
        read_csv_bundle(spark, str(tmp_path / "absent"), {"field_train": schema})["field_train"]


def test_exact_median_equals_a_sort(spark):
    import statistics

    from furrow.operators.ordered import exact_median

    mixed = [float(k * 37 % 101) for k in range(200)] + [50.0] * 150 + [-1e9, 1e9]
    for values in (mixed, mixed[:-1], [3.0], [1.0, 2.0], [7.0] * 9 + [1.0]):
        df = spark.createDataFrame([(v,) for v in [*values, None]], "x double")
        assert exact_median(df, "x") == statistics.median(values)
    assert exact_median(df.where("x is null"), "x") is None


def test_regression_target_profile(spark):
    df = spark.createDataFrame([(k,) for k in [1, 1, 2, 5, None]], "y int")
    found = profile.regression_target(df, "y", threshold=2).first()
    assert tuple(found) == ("y", 5, 4, 3, True, 2.25, 1.5, found["stddev"], 1.0, 5.0)
    assert abs(found["stddev"] - 1.8929694486) < 1e-9
    assert not profile.regression_target(df, "y", threshold=3).first()["regression_like"]
    assert profile.regression_target(df.where("y is null"), "y").first()["median"] is None
