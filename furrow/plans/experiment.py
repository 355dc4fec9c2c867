"""End-to-end experiments: calibrate the three-view blend, evaluate on the holdout, refit and submit.

The current approach blends a weighted three-class model with two
adjacent-pair specialists.  Blend weights and the High offset are learned on
an inner stratified split of the training rows, so holdout labels are used
only for the final score.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import presets
from furrow.functions.probability import argmax_label, normalize, weighted_blend
from furrow.operators import decisions, metrics, models
from furrow.operators.boosting import BoostSettings
from furrow.operators.joins import BROADCAST_MAX_ROWS, lookup_join
from furrow.operators.parts import holdout_rows, id_truth, labelled_ids, labelled_train_rows, valid_label
from furrow.operators.splits import benchmark_split_table, is_chosen, last_chosen, validation_quotas
from furrow.session import compiled_stage_limit, stored

P = ("p_low", "p_medium", "p_high")
LM = ("lm_low", "lm_medium", "lm_high")
MH = ("mh_low", "mh_medium", "mh_high")


@dataclass
class Calibration:
    w_base: float
    w_low_medium: float
    w_medium_high: float
    high_shift: float
    inner_balanced_accuracy: float
    rounds: tuple[int, int, int]  # kept by the three-class model and the two specialists


@dataclass
class BlendModel:
    multiclass: models.ClassModel
    low_medium: models.ClassModel
    medium_high: models.ClassModel


def fit_blend_models(train: DataFrame, settings: BoostSettings, eval_rows: DataFrame | None = None,
                     calibrated: Calibration | None = None, labels: Sequence[str] = presets.LABELS) -> BlendModel:
    """The three models, fitted side by side: stopped by ``eval_rows``, or after the rounds that were ``calibrated``."""
    rounds = calibrated.rounds if calibrated else (settings.rounds,) * 3
    fits = (
        lambda s: models.fit_multiclass(train, s, eval_rows=eval_rows, labels=labels),
        lambda s: models.fit_pair_specialist(train, labels[0:2], s, eval_rows=eval_rows),
        lambda s: models.fit_pair_specialist(train, labels[1:3], s, eval_rows=eval_rows),
    )
    return BlendModel(*at_once([partial(fit, replace(settings, rounds=n)) for fit, n in zip(fits, rounds)]))


def at_once(jobs: Sequence[Callable]) -> list:
    """Results of jobs that Spark runs at the same time, as each of them ends in one long task."""
    spark = SparkSession.active()
    with_session = inheritable_thread_target(spark)
    with compiled_stage_limit(spark), ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        return [f.result() for f in [pool.submit(with_session(job)) for job in jobs]]


def blend_inputs(model: BlendModel, rows: DataFrame, id_col: str = presets.ID) -> DataFrame:
    """id, p_*, q_medium, q_high and both specialist views for each id of ``rows``."""
    p = models.multiclass_probabilities(model.multiclass, rows, id_col)
    qm = models.specialist_probability(model.low_medium, rows, "q_medium", id_col)
    qh = models.specialist_probability(model.medium_high, rows, "q_high", id_col)
    j = p.join(qm, id_col).join(qh, id_col)
    return j.select(id_col, *P, "q_medium", "q_high", *decisions.specialist_view_columns(P))


def blended_labels(inputs: DataFrame, cal: Calibration, id_col: str = presets.ID, target: str = presets.TARGET,
                   labels: Sequence[str] = presets.LABELS) -> DataFrame:
    b = weighted_blend([list(P), list(LM), list(MH)], [cal.w_base, cal.w_low_medium, cal.w_medium_high])
    shifted = normalize([b[0], b[1], b[2] + cal.high_shift])
    return inputs.select(id_col, argmax_label(shifted, labels).alias(target))


def inner_split(rows: DataFrame, fraction: float = presets.INNER_FRACTION, seed: int = presets.INNER_SEED,
                id_col: str = presets.ID, target: str = presets.TARGET) -> tuple[DataFrame, DataFrame]:
    """(inner train rows, inner validation rows): a stratified split of the uniquely labelled ids.

    Both are filters on ``rows``, which are read many times from here on and should be a stored table; only ids, labels
    and hashes are shuffled.
    """
    ids = stored(labelled_ids(rows, id_col, target), "labelled_ids")
    single = ids.where("single")
    unclear = stored(ids.where(~F.col("single") & F.col(id_col).isNotNull()).select(id_col), "unclear_ids")
    quotas = validation_quotas(single, fraction)
    valid = is_chosen(last_chosen(single, quotas, seed, id_col), quotas, seed, id_col, target)
    known = rows.where(F.col(id_col).isNotNull() & valid_label(target))
    count = unclear.count()
    if count:
        known = known.join(F.broadcast(unclear) if count <= BROADCAST_MAX_ROWS else unclear, id_col, "left_anti")
    return known.where(~valid), known.where(valid)


def calibrate(train: DataFrame, settings: BoostSettings, id_col: str = presets.ID,
              target: str = presets.TARGET) -> Calibration:
    """Blend weights, High offset and rounds learned on an inner 15% split of ``train``."""
    inner_train, inner_valid = inner_split(train, id_col=id_col, target=target)
    model = fit_blend_models(inner_train, settings, eval_rows=inner_valid)
    truth = id_truth(inner_valid, id_col, target)
    scored = blend_inputs(model, inner_valid, id_col).join(truth, id_col).withColumnRenamed("truth", "y")
    best = decisions.tune_blend_weights(stored(scored, "blend_inputs")).first()
    return Calibration(best["w_base"], best["w_low_medium"], best["w_medium_high"], best["high_shift"],
                       best["balanced_accuracy"],
                       tuple(m.trees.kept for m in (model.multiclass, model.low_medium, model.medium_high)))


def calibration_frame(spark: SparkSession, cal: Calibration) -> DataFrame:
    return spark.createDataFrame(
        [(cal.w_base, cal.w_low_medium, cal.w_medium_high, cal.high_shift, cal.inner_balanced_accuracy)],
        "w_base double, w_low_medium double, w_medium_high double, high_shift double, "
        "inner_balanced_accuracy double")


def training_part(field_train: DataFrame, fraction: float = presets.HOLDOUT_FRACTION) -> DataFrame:
    """The labelled rows outside the hash holdout, stored: a fit reads them several times, and the ids' hash is slow."""
    return stored(labelled_train_rows(field_train, fraction=fraction), "training_part")


def holdout_part(field_train: DataFrame, fraction: float = presets.HOLDOUT_FRACTION) -> DataFrame:
    """The rows of the hash holdout, stored for several models to score."""
    return stored(holdout_rows(field_train, fraction=fraction), "holdout_part")


def check_predictions(pred: DataFrame, ids: DataFrame, id_col: str = presets.ID, target: str = presets.TARGET,
                      labels: Sequence[str] = presets.LABELS) -> None:
    """Fail unless ``pred`` has each id of ``ids`` exactly once, no other id, and only known labels."""
    per_id = pred.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"),
                                      F.count_if(~valid_label(target, labels) | F.col(target).isNull()).alias("_bad"))
    j = per_id.join(ids.select(id_col, F.lit(True).alias("_in")), id_col, "full_outer")
    got = j.agg(
        F.count_if(F.col("_n") > 1).alias("duplicate_ids"),
        F.count_if(F.col("_in").isNull()).alias("extra_ids"),
        F.count_if(F.col("_n").isNull()).alias("missing_ids"),
        F.coalesce(F.sum("_bad"), F.lit(0)).alias("unknown_labels"),
    ).first().asDict()
    broken = {k: v for k, v in got.items() if v}
    if broken:
        raise ValueError(f"predictions break the contract: {broken}")


def score(pred: DataFrame, truth: DataFrame, benchmark: str, id_col: str = presets.ID,
          target: str = presets.TARGET) -> DataFrame:
    scored = pred.join(truth, id_col).select(F.lit(benchmark).alias("benchmark"), "truth",
                                             F.col(target).alias("pred"))
    return metrics.recall_summary(scored, ["benchmark"])


def holdout_evaluation(field_train: DataFrame, settings: BoostSettings) -> DataFrame:
    train, hold = training_part(field_train), holdout_part(field_train)
    cal = calibrate(train, settings)
    model = fit_blend_models(train, settings, calibrated=cal)
    pred = stored(blended_labels(blend_inputs(model, hold), cal), "holdout_predictions")
    check_predictions(pred, hold.select(presets.ID).distinct())
    return score(pred, id_truth(hold), "full")


@dataclass
class OrdinalModel:
    not_low: models.ClassModel
    high: models.ClassModel

    def rounds(self) -> tuple[int, int]:
        return self.not_low.trees.kept, self.high.trees.kept


def fit_ordinal_models(train: DataFrame, settings: BoostSettings, eval_rows: DataFrame | None = None,
                       rounds: tuple[int, int] | None = None, labels: Sequence[str] = presets.LABELS) -> OrdinalModel:
    """P(not Low) and P(High), stopped by ``eval_rows`` or after the given numbers of ``rounds``."""
    return OrdinalModel(*at_once([
        partial(models.fit_cumulative, train, positive, replace(settings, rounds=n), eval_rows=eval_rows)
        for positive, n in zip((labels[1:], labels[2:]), rounds or (settings.rounds,) * 2)]))


def ordinal_inputs(model: OrdinalModel, rows: DataFrame, id_col: str = presets.ID) -> DataFrame:
    """id, p_not_low and p_high for each id of ``rows``."""
    return models.specialist_probability(model.not_low, rows, "p_not_low", id_col).join(
        models.specialist_probability(model.high, rows, "p_high", id_col), id_col)


def ordinal_holdout_run(field_train: DataFrame, settings: BoostSettings) -> DataFrame:
    """Learn thresholds on an inner split, refit both models, then label, check and score the holdout."""
    train, hold = training_part(field_train), holdout_part(field_train)
    inner_train, inner_valid = inner_split(train, seed=presets.ORDINAL_INNER_SEED)
    inner = fit_ordinal_models(inner_train, settings, inner_valid)
    truth = id_truth(inner_valid).withColumnRenamed("truth", "y")
    tuned = decisions.tune_ordinal_thresholds(
        stored(ordinal_inputs(inner, inner_valid).join(truth, presets.ID), "ordinal_inputs")).first()
    model = fit_ordinal_models(train, settings, rounds=inner.rounds())
    inputs = ordinal_inputs(model, hold)
    pred = stored(decisions.decode_ordinal(inputs, presets.ID, "p_not_low", "p_high", tuned["t_not_low"],
                                           tuned["t_high"]).withColumnRenamed("label", presets.TARGET), "ordinal_labels")
    check_predictions(pred, hold.select(presets.ID).distinct())
    result = score(pred, id_truth(hold), "full")
    return result.select(F.lit(tuned["t_not_low"]).alias("t_not_low"), F.lit(tuned["t_high"]).alias("t_high"),
                         F.lit(tuned["balanced_accuracy"]).alias("inner_balanced_accuracy"),
                         "rows", "balanced_accuracy", "recall_low", "recall_medium", "recall_high")


def refit_predict(field_train: DataFrame, test: DataFrame, settings: BoostSettings) -> DataFrame:
    """Calibrate on all labelled rows, refit without early stopping, label every test id."""
    train = field_train.where(valid_label(presets.TARGET))
    cal = calibrate(train, settings)
    model = fit_blend_models(train, settings, calibrated=cal)
    return stored(blended_labels(blend_inputs(model, test), cal), "test_predictions")


def submission(field_train: DataFrame, test: DataFrame, sample: DataFrame, settings: BoostSettings,
               out_path: str) -> DataFrame:
    """Refit, predict every test id, check ids against the test table, write in the sample's column order."""
    from furrow.sources.sinks import read_current, sorted_csv

    pred = refit_predict(field_train, test, settings)
    check_predictions(pred, test.select(presets.ID).distinct())
    ordered = pred.select(*sample.columns)
    sorted_csv(ordered, out_path, presets.ID)
    return read_current(pred.sparkSession, out_path, fmt="csv", header="true",
                        schema=",".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sample.schema.fields))


def run_id(commit: str = "0000000", when: float | None = None) -> str:
    """Start time (UTC), commit and a random part, so that runs started in the same second stay apart."""
    started = time.strftime("%Y%m%d-%H%M%S", time.gmtime(when or time.time()))
    return f"{started}-{commit}-{uuid.uuid4().hex[:6]}"


def stored_split(field_train: DataFrame, path: str) -> DataFrame:
    """The split table kept at ``path``; the first run in a folder creates it."""
    from furrow.sources.sinks import read_current, versions, write_table

    if not versions(field_train.sparkSession, path):
        write_table(benchmark_split_table(field_train), path, sort_by=[presets.ID])
    return read_current(field_train.sparkSession, path)


def record_run(spark: SparkSession, out_root: str, summary: dict) -> None:
    """Archive a run's summary below ``out_root`` and append its line to the ledger there."""
    from furrow.sources.sinks import append_once, write_table

    rid, value = summary["run_id"], summary["metric_value"]
    body = json.dumps(summary, sort_keys=True, indent=2)
    write_table(spark.createDataFrame([(f"history/{rid}/summary.json", body)], "path string, body string"),
                f"{out_root}/history/{rid}", force=True)
    line = summary | {"metric_value": "nan" if value is None else f"{value:.6f}",
                      "runtime_seconds": f"{summary['runtime_seconds']:.1f}", "snapshot": f"history/{rid}"}
    columns = ("run_id", "commit", "benchmark", "approach", "metric_name", "metric_direction", "metric_value",
               "runtime_seconds", "status", "description", "snapshot")
    append_once(spark.createDataFrame([tuple(line[c] for c in columns)], ", ".join(f"{c} string" for c in columns)),
                f"{out_root}/ledger", ["run_id"])


def evaluate_run(spark: SparkSession, field_train: DataFrame, split_path: str, out_root: str,
                 settings: BoostSettings, benchmark: str = "smoke", approach: str = "three_view_blend",
                 commit: str = "0000000", description: str = "three-view blend, inner-split calibration",
                 test: DataFrame | None = None, sample: DataFrame | None = None) -> DataFrame:
    """Fit on the benchmark's train part, predict and check its valid part, score, archive and log one line.

    Runs that share ``split_path`` are scored on the same split.  On any failure a line with status 'crash' and metric NaN is still
    appended, and the error is raised again.
    """
    from furrow.sources.sinks import write_table

    start = time.time()
    rid = run_id(commit, start)
    column = "benchmark_split" if benchmark == "full" else "smoke_split"
    status, value, error = "ran", None, None
    try:
        parts = stored_split(field_train, split_path).select(presets.ID, F.col(column).alias("_part"))
        used = parts.where(F.col("_part").isin("train", "valid"))
        rows = stored(lookup_join(field_train, used, presets.ID, "inner"), "benchmark_rows")
        train = rows.where((F.col("_part") == "train") & valid_label(presets.TARGET)).drop("_part")
        valid = rows.where(F.col("_part") == "valid").drop("_part")
        cal = calibrate(train, settings)
        model = fit_blend_models(train, settings, calibrated=cal)
        valid_ids = valid.select(presets.ID).distinct()
        pred = stored(blended_labels(blend_inputs(model, valid), cal), "predictions")
        check_predictions(pred, valid_ids)
        write_table(pred.select(presets.ID, presets.TARGET), f"{out_root}/predictions/{rid}-{benchmark}",
                    sort_by=[presets.ID])
        truth = id_truth(valid)
        metrics_row = score(pred, truth, benchmark).first()
        value = metrics_row["balanced_accuracy"]
        if test is not None and sample is not None:
            submission(field_train, test, sample, settings, f"{out_root}/submissions/{rid}")
        summary = {"metrics": {k: metrics_row[k] for k in ("balanced_accuracy", "rows", "recall_low",
                                                           "recall_medium", "recall_high")}}
    except Exception as exc:
        status, error, summary = "crash", f"{type(exc).__name__}: {exc}", {"metrics": {}}
    runtime = round(time.time() - start, 1)
    summary.update({"run_id": rid, "benchmark": benchmark, "approach": approach, "commit": commit,
                    "description": description, "metric_name": "balanced_accuracy",
                    "metric_direction": "maximize", "metric_value": value, "runtime_seconds": runtime,
                    "status": status, "error": error})
    record_run(spark, out_root, summary)
    if status == "crash":
        raise RuntimeError(f"run {rid} crashed: {error}")
    return spark.createDataFrame(
        [(rid, benchmark, approach, "balanced_accuracy", "maximize", round(value, 6), runtime, status)],
        "run_id string, benchmark string, approach string, metric_name string, metric_direction string, "
        "metric_value double, runtime_seconds double, status string")
