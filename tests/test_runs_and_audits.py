import json

import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from furrow.functions.hashing import in_holdout
from furrow.operators.audit import ledger_audit
from furrow.operators.predictions import error_slices
from furrow.plans.learners import MajorityLabel, learner_trials, standard_learners
from furrow.plans.shared_ledger import shared_ledger
from furrow.plans.template import template_classify
from furrow.sources.sinks import read_appended, read_current, table_files
from furrow.sources.tables import read_table


def test_findings_of_a_ledger_audit(spark):
    nan = float("nan")
    ledger = spark.createDataFrame([
        ("p", "h/ok", 0.5), ("p", "h/none", 0.5), ("p", "h/bad", 0.5), ("p", "h/twice", 0.5), ("p", "h/twice", 0.5),
        ("p", "h/differs", 0.5), ("p", "h/null", nan), ("p", "h/one", nan), ("p", None, 0.5), ("q", "h/ok", 0.5),
    ], "project string, snapshot string, metric_value double")
    bodies = {"ok": '{"metric_value": 0.5000001}', "bad": '{"metric', "twice": '{"metric_value": 0.5}',
              "differs": '{"metric_value": 0.6}', "null": '{"metric_value": NaN}', "one": '{"metric_value": 1}',
              "alone": '{}'}  # made-up summaries
    summaries = spark.createDataFrame([("p", f"h/{k}/summary.json", v) for k, v in bodies.items()],
                                      "project string, path string, body string")
    rows = ledger_audit(ledger, summaries).collect()
    found = {(r["project"], (r["path"] or "h/-").split("/")[1]): r["finding"] for r in rows}
    assert found == {
        ("p", "ok"): "ok", ("p", "none"): "no_summary", ("p", "bad"): "invalid_summary", ("p", "twice"): "repeated_line",
        ("p", "differs"): "metric_differs", ("p", "null"): "ok", ("p", "one"): "metric_differs",
        ("p", "alone"): "no_ledger_line", ("p", "-"): "no_summary", ("q", "ok"): "no_summary"}
    assert sum(r["ledger_lines"] for r in rows) == 10


def test_workers_share_a_ledger(spark, tmp_path):
    def body(run):
        return json.dumps({"run_id": run, "metric_value": 0.5, "status": "ran", "runtime_seconds": 1})

    runs = [("a", "1"), ("b", "1"), ("c", "2"), ("d", None)]  # the run 1 has two summaries
    summaries = spark.createDataFrame([("p", f"h/{k}/summary.json", body(r)) for k, r in runs],
                                      "project string, path string, body string")
    requests = spark.sql("""SELECT 'p' AS project, run_id, status, timestamp'2026-01-01' AS requested_at,
        timestamp'2026-01-02' AS received_at FROM VALUES ('1', 'keep'), ('2', 'KEEP'), ('9', 'keep') t(run_id, status)""")
    for _ in range(2):
        rows = shared_ledger(summaries, requests, str(tmp_path)).collect()
        assert sorted((r["run_id"] or "", r["snapshot"], r["status"], r["updated"]) for r in rows) == [
            ("", "h/d", "ran", False), ("1", "h/a", "keep", True), ("2", "h/c", "ran", False)]
        rejected = read_current(spark, f"{tmp_path}/rejected").collect()
        assert sorted((r["run_id"], r["reason"]) for r in rejected) == [("2", "bad_status"), ("9", "unknown_run")]
    assert table_files(spark, f"{tmp_path}/ledger")[0] == 2  # one append, one update


def test_majority_run_of_a_classification_bundle(spark, tmp_path):
    ids = spark.range(200).withColumn("hold", in_holdout("id"))
    # Both labels cover half of the rows to fit, so the label on the smallest id wins.
    fit = [r["id"] for r in ids.where("not hold").collect()][:100]
    hold = [r["id"] for r in ids.where("hold").collect()][:10]
    rows = [(i, "b" if k % 2 == 0 else "a") for k, i in enumerate(fit)] + [(i, "a") for i in hold[:6]]
    rows += [(hold[6], "b"), (hold[7], "new"), (hold[8], None)]
    train = spark.createDataFrame(rows, "id long, Irrigation_Need string")
    test, sample = spark.range(500, 510), spark.range(500, 510).withColumn("Irrigation_Need", F.lit("Low"))
    found = template_classify(train, test, sample, str(tmp_path)).first()
    assert tuple(found) == (100, 8, "b", 1 / 8, 1 / 3, "a", 10)
    assert read_appended(spark, f"{tmp_path}/ledger").first()["metric_value"] == "0.333333"
    with pytest.raises(ValueError, match="empty"):
        template_classify(train.where(in_holdout("id")), test, sample, str(tmp_path))


class Broken(Estimator):
    def _fit(self, dataset):
        raise ValueError("cannot learn")


def test_any_learner_takes_the_same_run(spark, sf0001, tmp_path):
    field = read_table(spark, sf0001, "field_train")
    rows = {r["learner"]: r for r in learner_trials(field, standard_learners(), str(tmp_path)).collect()}
    majority = rows.pop("majority")
    recalls = [majority[f"recall_{c}"] for c in ("low", "medium", "high")]
    assert sorted(recalls) == [0.0, 0.0, 1.0] and len(rows) == 2
    assert all(r["balanced_accuracy"] > 0.5 and r["rows"] == majority["rows"] for r in rows.values())
    with pytest.raises(ValueError, match="cannot learn"):
        learner_trials(field, {"broken": Broken(), "majority": MajorityLabel()}, str(tmp_path))
    lines = read_appended(spark, f"{tmp_path}/ledger").collect()
    assert sorted((r["approach"], r["status"]) for r in lines) == [
        ("broken", "crash"), ("decision_tree", "ran"), ("logistic", "ran"), ("majority", "ran"), ("majority", "ran")]


def test_recall_by_level_of_a_file(spark):
    hold = [r["id"] for r in spark.range(200).where(in_holdout("id")).collect()][:5]
    labels, crops = ["Low", "Low", "High", "High", None], ["x", None, "x", "x", "x"]
    field = spark.createDataFrame([*zip(hold, crops, labels), (hold[0], "x", "Low"), (hold[3], "y", "High")],
                                  "id long, crop string, Irrigation_Need string")
    lines = [("f", 0, ["id", "Irrigation_Need"])] + [("f", k + 1, [str(i), "Low"]) for k, i in enumerate(hold)]
    lines += [("g", 0, ["id", "Irrigation_Need"]), ("g", 1, [str(hold[0]), "Low"])]  # lacks ids, so not scored
    found = error_slices(spark.createDataFrame(lines, "file string, line_no long, cells array<string>"), field, ["crop"])
    assert sorted((r["file"], r["level"] or "", r["label"], r["ids"], r["correct"], r["recall"], r["file_recall"])
                  for r in found.collect()) == [
        ("f", "", "Low", 1, 1, 1.0, 1.0), ("f", "x", "High", 1, 0, 0.0, 0.0), ("f", "x", "Low", 1, 1, 1.0, 1.0)]
