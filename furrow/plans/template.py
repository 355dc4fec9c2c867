"""Generic harness on any (train, test, sample) bundle: contract, hash split, constant baseline, score, refit."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import presets
from furrow.functions.hashing import in_holdout
from furrow.operators import metrics
from furrow.operators.profile import dataset_contract
from furrow.plans.experiment import run_id
from furrow.sources.sinks import append_once, sorted_csv


def _require_contract(*args) -> None:
    broken = dataset_contract("bundle", *args).where(~F.col("passed")).collect()
    if broken:
        raise ValueError(f"dataset contract violated: {[(r['rule'], r['violations']) for r in broken]}")


def _submit_and_log(test: DataFrame, sample: DataFrame, prediction: Column, out_root: str, id_col: str, metric: str,
                    direction: str, value: float, description: str, commit: str, start: float) -> None:
    """Write ``prediction`` for every test id in the sample's column order and append one nine-column ledger line."""
    rid = run_id(commit, start)
    sub = test.select(id_col, prediction.alias(sample.columns[1]))
    sorted_csv(sub.select(*sample.columns), f"{out_root}/submissions/{rid}", id_col)
    line = test.sparkSession.createDataFrame(
        [(rid, commit, metric, direction, f"{value:.6f}", f"{time.time() - start:.1f}", "ran", description,
          f"history/{rid}")],
        "run_id string, commit string, metric_name string, metric_direction string, metric_value string, "
        "runtime_seconds string, status string, description string, snapshot string")
    append_once(line, f"{out_root}/ledger", ["run_id"])


def template_evaluate(spark: SparkSession, train: DataFrame, test: DataFrame, sample: DataFrame, out_root: str,
                      target: str = "PitNextLap", id_col: str = presets.ID, task_type: str = "regression",
                      metric: str = "rmse", direction: str = "minimize",
                      fraction: float = presets.HOLDOUT_FRACTION, commit: str = "0000000") -> DataFrame:
    """Mean-prediction baseline of a regression bundle, scored on the hash holdout, refit and submitted.

    Fails on any dataset-contract violation.  Writes the submission in the
    sample's column order and appends a nine-column ledger line.
    """
    start = time.time()
    _require_contract(train, test, sample, task_type, target, direction, fraction, id_col)
    hold = in_holdout(id_col, fraction)
    y = F.col(target).cast("double")
    stats = train.agg(
        F.count_if(~hold).alias("fit_rows"), F.count_if(hold).alias("valid_rows"),
        F.avg(F.when(~hold, y)).alias("prediction"), F.avg(y).alias("test_prediction"),
    ).first()
    valid = train.where(hold).withColumn("_pred", F.lit(stats["prediction"]).cast("double"))
    err = metrics.regression_errors(valid, target, "_pred").first()
    test_rows = test.count()
    _submit_and_log(test, sample, F.lit(stats["test_prediction"]).cast("double"), out_root, id_col, metric, direction,
                    err["rmse"] if metric == "rmse" else err["mae"], "mean baseline", commit, start)
    return spark.createDataFrame(
        [(stats["fit_rows"], stats["valid_rows"], stats["prediction"], err["rmse"], err["mae"],
          stats["test_prediction"], test_rows)],
        "fit_rows bigint, valid_rows bigint, prediction double, rmse double, mae double, "
        "test_prediction double, test_rows bigint")


def template_classify(train: DataFrame, test: DataFrame, sample: DataFrame, out_root: str, target: str = presets.TARGET,
                      id_col: str = presets.ID, fraction: float = presets.HOLDOUT_FRACTION,
                      commit: str = "0000000") -> DataFrame:
    """Majority-label baseline of a classification bundle, scored on the hash holdout, refit and submitted.

    Every distinct text is a class and unlabelled rows are left out.  Ties go to the label found on the smallest id,
    then to the smaller text.  Fails on a dataset-contract violation and if either side of the split is empty.
    """
    start = time.time()
    _require_contract(train, test, sample, "classification", target, "maximize", fraction, id_col)
    hold = in_holdout(id_col, fraction)
    labels = train.where(F.col(target).isNotNull()).groupBy(F.col(target).alias("label")).agg(
        F.count_if(~hold).alias("fit"), F.count_if(hold).alias("valid"), F.count(F.lit(1)).alias("rows"),
        F.min(F.when(~hold, F.col(id_col))).alias("fit_id"), F.min(id_col).alias("id"))

    def most(rows: str, first: str) -> Column:
        return F.min_by("label", F.when(F.col(rows) > 0, F.struct(-F.col(rows), first, "label")))

    chosen = labels.agg(F.sum("fit").alias("fit_rows"), F.sum("valid").alias("valid_rows"),
                        most("fit", "fit_id").alias("prediction"), most("rows", "id").alias("test_prediction")).first()
    if not chosen["fit_rows"] or not chosen["valid_rows"]:
        raise ValueError(f"a side of the split is empty: {chosen['fit_rows']} rows to fit, {chosen['valid_rows']} to score")
    hit = (F.col("label") == chosen["prediction"]).cast("double")
    scores = labels.where("valid > 0").agg((F.sum(hit * F.col("valid")) / F.sum("valid")).alias("accuracy"),
                                           F.avg(hit).alias("balanced_accuracy")).first()
    _submit_and_log(test, sample, F.lit(chosen["test_prediction"]), out_root, id_col, "balanced_accuracy", "maximize",
                    scores["balanced_accuracy"], "majority baseline", commit, start)
    return train.sparkSession.createDataFrame(
        [(chosen["fit_rows"], chosen["valid_rows"], chosen["prediction"], scores["accuracy"],
          scores["balanced_accuracy"], chosen["test_prediction"], test.count())],
        "fit_rows bigint, valid_rows bigint, prediction string, accuracy double, balanced_accuracy double, "
        "test_prediction string, test_rows bigint")
