import math

import pytest

from furrow.operators import encoders, metrics

# Made-up rows of the worked example: id, group, x, truth, prediction.
ROWS = [
    (1, "a", 10.0, "Low", "Low"),
    (2, "a", 20.0, "Low", "Medium"),
    (3, "a", 30.0, "Medium", "Medium"),
    (4, "a", 40.0, "High", "High"),
    (5, "b", 10.0, "Low", "Low"),
    (6, "b", 30.0, "Medium", "High"),
    (7, "c", 50.0, "Low", "Low"),
    (8, None, 60.0, "Medium", "Medium"),
]
SCHEMA = "id long, g string, x double, y string, pred string"


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_target_encoding_example(rows):
    t = encoders.fit_target_encodings(rows, [("g", ("g",), 10.0)], target="y")
    got = {r["level_1"]: r for r in t.collect()}
    a = got["a"]
    assert (round(a["te_Low"], 6), round(a["te_Medium"], 6), round(a["te_High"], 6)) == (0.5, 0.339286, 0.160714)
    assert None in got  # a NULL level is fitted as its own level
    applied = encoders.apply_target_encodings(rows, t, [("g",)]).collect()
    by_id = {r["id"]: r for r in applied}
    assert by_id[8]["g_te_Low"] is None  # a NULL key never matches
    assert round(by_id[1]["g_te_Low"], 6) == 0.5


def test_frequency_example(rows):
    t = encoders.frequency_table(rows, ["g"], [])
    a = [r for r in t.collect() if r["level_1"] == "a"][0]
    assert (a["count"], round(a["count_log"], 6), a["freq"]) == (4, 1.609438, 0.5)


def test_group_context_example(rows):
    stats = encoders.group_context_stats(rows, [("g",)], ["x"])
    out = {r["id"]: r for r in encoders.group_context_features(rows, stats, [("g",)], ["x"]).collect()}
    r1 = out[1]
    assert (r1["mean"], round(r1["std"], 6), r1["delta"], round(r1["z"], 6), round(r1["ratio"], 6)) == (
        25.0, 12.909944, -15.0, -1.078365, 0.384615)
    r7 = out[7]
    assert r7["std"] is None and r7["z"] == 0.0 and round(r7["ratio"], 6) == 0.980392
    assert out[8]["mean"] is None and out[8]["z"] is None


def test_metrics_example(rows):
    s = metrics.recall_summary(rows.withColumn("k", rows.id * 0), ["k"], truth="y", pred="pred").first()
    assert round(s["balanced_accuracy"], 6) == 0.805556
    assert (s["recall_low"], round(s["recall_medium"], 6), s["recall_high"]) == (0.75, 0.666667, 1.0)
    acc = metrics.accuracy(rows.withColumn("k", rows.id * 0), ["k"], truth="y", pred="pred").first()
    assert acc["accuracy"] == 0.75
    cm = metrics.confusion_counts(rows.withColumn("k", rows.id * 0), ["k"], truth="y", pred="pred").collect()
    assert len(cm) == 9 and sum(r["ids"] for r in cm) == 8


def test_class_report_zero_denominators(spark):
    df = spark.createDataFrame([(0, "Low", "Low"), (0, "Low", "Medium")], "k int, truth string, pred string")
    rep = {r["label"]: r for r in metrics.class_report(df, ["k"]).collect()}
    assert rep["High"]["precision"] == 0.0 and rep["High"]["recall"] == 0.0 and rep["High"]["f1"] == 0.0
    assert rep["Low"]["recall"] == 0.5 and math.isclose(rep["Low"]["f1"], 2 / 3)


def test_regression_errors(spark):
    df = spark.createDataFrame([(1.0, 0.5), (0.0, 0.5), (None, 1.0)], "y double, yhat double")
    r = metrics.regression_errors(df, "y", "yhat").first()
    assert (r["rows"], r["mae"], r["rmse"]) == (2, 0.5, 0.5)


def test_encodings_shuffle_level_counts_and_not_rows(spark):
    """Rows that are all unlike in their levels taken together used to reach the shuffle one by one."""
    rows = spark.range(4_000).selectExpr(
        "string(id % 20) AS a", "string(id div 20 % 20) AS b", "string(id div 400) AS c", "'Low' AS Irrigation_Need")
    key_sets = encoders.single_key_sets(("a", "b", "c"), 1.0) + encoders.pair_key_sets([("a", "b")], 1.0)
    fitted = encoders.fit_target_encodings(rows, key_sets)
    plan = fitted._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(key_set" in plan and "hashpartitioning(a" not in plan
    got = {(r["key_set"], r["level_1"], r["level_2"]): r["rows"] for r in fitted.collect()}
    assert len(got) == 20 + 20 + 10 + 400 and got["a", "3", None] == 200
    assert got[encoders.key_set_name(("a", "b")), "3", "7"] == 10


def test_encodings_count_missing_levels_and_other_labels(spark):
    rows = spark.createDataFrame([(None, "x", "Low"), (None, None, "High"), ("u", "x", "other"), ("u", "x", None)],
                                 "a string, b string, Irrigation_Need string")
    fitted = encoders.fit_target_encodings(rows, encoders.pair_key_sets([("a", "b")], 0.0)).collect()
    assert {(r["level_1"], r["level_2"], r["rows"], r["te_Low"], r["te_High"]) for r in fitted} == {
        (None, "x", 1, 1.0, 0.0), (None, None, 1, 0.0, 1.0), ("u", "x", 2, 0.0, 0.0)}
