"""Jobs over a dataset folder: each reads the stored tables and returns a DataFrame.

Every job takes the SparkSession and the folder holding the tables, so it
runs unchanged on a laptop sample or a cluster-wide copy of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import presets
from furrow.operators import encoders, features, parts, profile, splits
from furrow.plans.lookup import encoding_lookup_classifier as _lookup
from furrow.session import stored
from furrow.sources.tables import read_table

FIELD_BUNDLE = ("field_train", "field_test", "submission_sample")
PIT_BUNDLE = ("pit_laps", "pit_laps_test", "pit_submission_sample")


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- splits -----------------------------------------------------------------

def encoding_lookup_classifier(spark: SparkSession, root: str) -> DataFrame:
    return _lookup(_t(spark, root, "field_train"))


def hash_split(spark: SparkSession, root: str) -> DataFrame:
    return splits.hash_split(_t(spark, root, "field_train"))


def benchmark_part(spark: SparkSession, root: str) -> DataFrame:
    return parts.holdout_rows(_t(spark, root, "field_train"))


def prediction_template(spark: SparkSession, root: str) -> DataFrame:
    return splits.prediction_template(_t(spark, root, "field_train"))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    return splits.stratified_split(_t(spark, root, "field_train"))


def stratified_subset(spark: SparkSession, root: str) -> DataFrame:
    return splits.stratified_subset(_t(spark, root, "field_train"))


def benchmark_split_table(spark: SparkSession, root: str) -> DataFrame:
    return splits.benchmark_split_table(_t(spark, root, "field_train"))


def split_balance(spark: SparkSession, root: str) -> DataFrame:
    return splits.split_balance(splits.benchmark_split_with_labels(_t(spark, root, "field_train")))


# --- profiling ----------------------------------------------------------------

def profile_shape_roles(spark: SparkSession, root: str) -> DataFrame:
    tr, te, sa = (_t(spark, root, n) for n in FIELD_BUNDLE)
    return profile.profile_shape_roles(spark, tr, te, sa)


def profile_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    names = ("field_train", "field_test", "pit_laps", "pit_laps_test")
    return profile.profile_duplicate_rows({n: _t(spark, root, n) for n in names})


def profile_key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_key_uniqueness({n: _t(spark, root, n) for n in FIELD_BUNDLE + PIT_BUNDLE})


def profile_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_null_counts({n: _t(spark, root, n) for n in ("field_train", "field_test")})


def id_alignment(spark: SparkSession, root: str) -> DataFrame:
    return profile.id_alignment({
        "field": (_t(spark, root, "submission_sample"), _t(spark, root, "field_test")),
        "pit": (_t(spark, root, "pit_submission_sample"), _t(spark, root, "pit_laps_test")),
    })


def profile_class_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profile.class_distribution(_t(spark, root, "field_train"))


def profile_regression_target(spark: SparkSession, root: str) -> DataFrame:
    return profile.regression_target(_t(spark, root, "pit_laps"), "LapTime_s")


def profile_category_overlap(spark: SparkSession, root: str) -> DataFrame:
    return profile.category_overlap(_t(spark, root, "field_train"), _t(spark, root, "field_test"))


def profile_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    return profile.numeric_summary(_t(spark, root, "field_train"))


def approx_numeric_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return profile.numeric_quantiles(_t(spark, root, "field_train"))


def approx_level_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return profile.level_cardinality({n: _t(spark, root, n) for n in ("field_train", "field_test")})


def dataset_contract(spark: SparkSession, root: str) -> DataFrame:
    field = profile.dataset_contract("field", *(_t(spark, root, n) for n in FIELD_BUNDLE),
                                     "classification", presets.TARGET, "maximize", presets.HOLDOUT_FRACTION)
    pit = profile.dataset_contract("pit", *(_t(spark, root, n) for n in PIT_BUNDLE),
                                   "regression", "PitNextLap", "minimize", presets.HOLDOUT_FRACTION)
    return field.unionByName(pit)


def snapshot_drift_profile(spark: SparkSession, root: str) -> DataFrame:
    from furrow.operators.deliveries import drift_profile

    return drift_profile(_t(spark, root, "field_train"), _t(spark, root, "field_snapshot"))


def delivery_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the merged table and the rows set aside below ``out``; returns the merged table."""
    from furrow.operators.deliveries import merge_delivery
    from furrow.session import new_scratch_path
    from furrow.sources.sinks import read_current, write_table

    out = out or new_scratch_path(spark, "delivery")
    merged, aside = merge_delivery(_t(spark, root, "field_train"), _t(spark, root, "field_snapshot"))
    write_table(aside, f"{out}/quarantine", force=True)
    write_table(merged, f"{out}/merged", force=True)
    return read_current(spark, f"{out}/merged")


# --- row features ------------------------------------------------------------

def threshold_flags(spark: SparkSession, root: str) -> DataFrame:
    return features.threshold_flags(_t(spark, root, "field_train"))


def linear_class_scores(spark: SparkSession, root: str) -> DataFrame:
    return features.linear_class_scores(_t(spark, root, "field_train"))


def rounding_flags(spark: SparkSession, root: str) -> DataFrame:
    return features.rounding_flags(_t(spark, root, "field_train"))


def interaction_features(spark: SparkSession, root: str) -> DataFrame:
    return features.interaction_features(_t(spark, root, "field_train"))


def ordinal_encode(spark: SparkSession, root: str) -> DataFrame:
    return features.ordinal_encode(_t(spark, root, "field_train"))


# --- fitted features ----------------------------------------------------------

def _fit_rows(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "field_train").where(parts.valid_label(presets.TARGET))


def target_encoding(spark: SparkSession, root: str) -> DataFrame:
    return encoders.target_encoding(_fit_rows(spark, root))


def pair_target_encoding(spark: SparkSession, root: str) -> DataFrame:
    return encoders.pair_target_encoding(_fit_rows(spark, root))


def encoding_tables(spark: SparkSession, root: str) -> DataFrame:
    return encoders.encoding_tables(parts.labelled_train_rows(_t(spark, root, "field_train")))


def apply_target_encoding(spark: SparkSession, root: str) -> DataFrame:
    train = _t(spark, root, "field_train")
    tables = encoders.fit_target_encodings(parts.labelled_train_rows(train), encoders.single_key_sets())
    return encoders.apply_target_encodings(
        parts.holdout_rows(train), tables, [(c,) for c in presets.CATEGORICALS], keep=[presets.ID])


def group_context_features(spark: SparkSession, root: str) -> DataFrame:
    train = _t(spark, root, "field_train")
    stats = encoders.group_context_stats(parts.train_rows(train))
    return encoders.group_context_features(parts.holdout_rows(train), stats)


def frequency_encoding(spark: SparkSession, root: str) -> DataFrame:
    return encoders.frequency_table(parts.train_rows(_t(spark, root, "field_train")))


# --- prediction files ---------------------------------------------------------

def _holdout(spark: SparkSession, root: str):
    from furrow.operators.predictions import Holdout

    return Holdout(_t(spark, root, "field_train"))


def prediction_glob_scan(spark: SparkSession, root: str, pattern: str = "artifacts/**/*.csv") -> DataFrame:
    from furrow.operators.predictions import parse_lines

    lines = _t(spark, root, "prediction_rows")
    return parse_lines(matching_files(lines, pattern))


def matching_files(lines: DataFrame, pattern: str = "artifacts/**/*.csv") -> DataFrame:
    """Lines of the files whose path matches a glob (``**`` spans folders, ``*`` and ``?`` stay in one)."""
    import re

    rx = "^" + (re.escape(pattern).replace(r"\*\*/", "(?:.*/)?").replace(r"\*\*", ".*")
                .replace(r"\*", "[^/]*").replace(r"\?", "[^/]")) + "$"
    return lines.where(F.col("file").rlike(rx))


def prediction_contract(spark: SparkSession, root: str) -> DataFrame:
    from furrow.operators.predictions import contract_status

    return contract_status(_t(spark, root, "prediction_rows"), _holdout(spark, root).ids)


def metric_accuracy(spark: SparkSession, root: str) -> DataFrame:
    from furrow.operators.predictions import file_accuracy

    return file_accuracy(_t(spark, root, "prediction_rows"), _holdout(spark, root))


def metric_balanced_accuracy(spark: SparkSession, root: str) -> DataFrame:
    from furrow.operators.predictions import file_balanced_accuracy

    return file_balanced_accuracy(_t(spark, root, "prediction_rows"), _holdout(spark, root))


def metric_class_report(spark: SparkSession, root: str) -> DataFrame:
    from furrow.operators.predictions import file_class_report

    return file_class_report(_t(spark, root, "prediction_rows"), _holdout(spark, root))


def metric_confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    from furrow.operators.predictions import file_confusion_counts

    return file_confusion_counts(_t(spark, root, "prediction_rows"), _holdout(spark, root))


def score_predictions(spark: SparkSession, root: str,
                      file: str = "artifacts/experiment_runs/20260611-142208-3fa91c2-full.csv") -> DataFrame:
    from furrow.operators.predictions import score_file

    return score_file(_t(spark, root, "prediction_rows"), _holdout(spark, root), file)


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    from furrow.operators.predictions import leaderboard as board

    lines = matching_files(_t(spark, root, "prediction_rows"))
    return board(lines, _holdout(spark, root))


def holdout_error_slices(spark: SparkSession, root: str) -> DataFrame:
    from furrow.operators.predictions import error_slices

    return error_slices(_t(spark, root, "prediction_rows"), _t(spark, root, "field_train"))


# --- run ledger ---------------------------------------------------------------

def ledger_scan(spark: SparkSession, root: str) -> DataFrame:
    from furrow.operators import ledger

    return ledger.ledger_scan(_t(spark, root, "run_ledger"))


def ledger_status_summary(spark: SparkSession, root: str) -> DataFrame:
    from furrow.operators import ledger

    return ledger.status_summary(_t(spark, root, "run_ledger"))


def ledger_running_best(spark: SparkSession, root: str) -> DataFrame:
    from furrow.operators import ledger

    return ledger.running_best(_t(spark, root, "run_ledger"))


def ledger_best_run(spark: SparkSession, root: str) -> DataFrame:
    from furrow.operators import ledger

    return ledger.best_runs(_t(spark, root, "run_ledger"))


def ledger_top_runs(spark: SparkSession, root: str) -> DataFrame:
    from furrow.operators import ledger

    return ledger.top_runs(_t(spark, root, "run_ledger"))


def smoke_confirmation(spark: SparkSession, root: str) -> DataFrame:
    from furrow.operators import ledger

    return ledger.smoke_confirmation(_t(spark, root, "run_ledger"))


def ledger_recent_runs(spark: SparkSession, root: str) -> DataFrame:
    from furrow.operators import ledger

    return ledger.recent_runs(_t(spark, root, "run_ledger"))


def ledger_update_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply status requests; the new ledger version and the rejected requests are written under ``out``."""
    from furrow.operators import ledger
    from furrow.session import new_scratch_path
    from furrow.sources.sinks import read_current, write_table

    out = out or new_scratch_path(spark, "ledger_update_status")
    updated, rejected = ledger.update_status(_t(spark, root, "run_ledger"), _t(spark, root, "status_updates"))
    write_table(rejected, f"{out}/rejected", force=True)
    write_table(updated, f"{out}/ledger", force=True)
    return read_current(spark, f"{out}/ledger").select("project", "line_no", "run_id", "status", "updated")


def run_summary_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed summary rows; invalid bodies are written to a quarantine table under ``out``."""
    from furrow.session import new_scratch_path
    from furrow.sources.sinks import write_table
    from furrow.sources.summaries import run_summary_ingest as ingest

    rows, quarantine = ingest(_t(spark, root, "run_summaries"))
    out = out or new_scratch_path(spark, "run_summary_ingest")
    write_table(quarantine, f"{out}/quarantine", force=True)
    return rows


def ledger_append(spark: SparkSession, root: str, ledger_path: str | None = None) -> DataFrame:
    """Append one text line per valid run summary to the ledger table, never twice per (project, run_id)."""
    from furrow.session import new_scratch_path
    from furrow.sources.sinks import append_once
    from furrow.sources.summaries import ledger_lines, parse_summaries, summary_rows

    ledger_path = ledger_path or new_scratch_path(spark, "ledger")
    lines = ledger_lines(summary_rows(parse_summaries(_t(spark, root, "run_summaries"))))
    return append_once(lines, ledger_path, ["project", "run_id"])


def shared_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from furrow.plans.shared_ledger import shared_ledger as run
    from furrow.session import new_scratch_path

    return run(_t(spark, root, "run_summaries"), _t(spark, root, "status_updates"),
               out or new_scratch_path(spark, "shared_ledger"))


def ledger_audit(spark: SparkSession, root: str) -> DataFrame:
    from furrow.operators.audit import ledger_audit as audit

    return audit(_t(spark, root, "run_ledger"), _t(spark, root, "run_summaries"))


def bundle_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from furrow.session import new_scratch_path
    from furrow.sources.bundle import bundle_ingest as ingest

    return ingest(spark, root, out or new_scratch_path(spark, "bundle"))


# --- models -------------------------------------------------------------------

def _settings(learning_rate: float = 0.03):
    from furrow.operators.boosting import BoostSettings

    return BoostSettings(learning_rate=learning_rate)


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    from furrow.operators.models import class_weights as weights

    return weights(parts.labelled_train_rows(_t(spark, root, "field_train")))


def constant_baseline(spark: SparkSession, root: str) -> DataFrame:
    from furrow.operators.models import constant_baseline as baseline

    train = _t(spark, root, "field_train")
    return baseline(parts.train_rows(train), parts.holdout_ids(train))


def _learning_rows(field: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The labelled training part as rows to learn from and rows that tell when to stop."""
    from furrow.plans.experiment import inner_split, training_part

    return inner_split(training_part(field))


def boosted_baseline(spark: SparkSession, root: str) -> DataFrame:
    from furrow.operators.models import boosted_baseline as baseline
    from furrow.plans.experiment import at_once

    field = _t(spark, root, "field_train")
    train, stop = _learning_rows(field)
    hold = parts.holdout_rows(field)
    raw, domain = at_once([lambda s=s: baseline(train, hold, s, _settings(0.05), stop) for s in ("raw", "domain_v1")])
    return stored(raw.unionByName(domain), "boosted_baseline")


def multiclass_probabilities(spark: SparkSession, root: str) -> DataFrame:
    from furrow.operators import models

    field = _t(spark, root, "field_train")
    train, stop = _learning_rows(field)
    model = models.fit_multiclass(train, _settings(), eval_rows=stop)
    return stored(models.multiclass_probabilities(model, parts.holdout_rows(field)), "multiclass_probabilities")


def boosting_rounds(spark: SparkSession, root: str) -> DataFrame:
    """The main model's losses round by round, and which rounds it keeps."""
    from furrow.operators import models

    train, stop = _learning_rows(_t(spark, root, "field_train"))
    trees = models.fit_multiclass(train, _settings(), eval_rows=stop).trees
    rows = [(n, a, b, n <= trees.kept) for n, (a, b) in enumerate(zip(trees.train_loss, trees.valid_loss), 1)]
    return spark.createDataFrame(rows, "round int, train_loss double, valid_loss double, kept boolean")


def ordered_target_encoding(spark: SparkSession, root: str) -> DataFrame:
    from furrow.operators.ordered_encoding import add_ordered_encodings

    columns = (presets.ID, *presets.CATEGORICALS, presets.TARGET)
    encoded = add_ordered_encodings(parts.labelled_train_rows(_t(spark, root, "field_train")).select(*columns))
    return encoded.drop(*columns[1:])


def pair_specialist(spark: SparkSession, root: str) -> DataFrame:
    from furrow.operators import models
    from furrow.plans.experiment import at_once

    field = _t(spark, root, "field_train")
    train, stop = _learning_rows(field)
    hold = parts.holdout_rows(field)
    lm, mh = at_once([lambda p=p: models.fit_pair_specialist(train, p, _settings(), eval_rows=stop)
                      for p in (presets.LABELS[0:2], presets.LABELS[1:3])])
    return stored(models.specialist_probability(lm, hold, "q_medium").join(
        models.specialist_probability(mh, hold, "q_high"), presets.ID), "pair_specialist")


def ordinal_probabilities(spark: SparkSession, root: str) -> DataFrame:
    from furrow.plans import experiment

    field = _t(spark, root, "field_train")
    train, stop = _learning_rows(field)
    return experiment.ordinal_inputs(experiment.fit_ordinal_models(train, _settings(), stop), parts.holdout_rows(field))


def ordinal_holdout_run(spark: SparkSession, root: str) -> DataFrame:
    from furrow.plans import experiment

    return experiment.ordinal_holdout_run(_t(spark, root, "field_train"), _settings())


def inner_split_calibration(spark: SparkSession, root: str) -> DataFrame:
    from furrow.plans import experiment

    cal = experiment.calibrate(experiment.training_part(_t(spark, root, "field_train")), _settings())
    return experiment.calibration_frame(spark, cal)


def holdout_evaluation(spark: SparkSession, root: str) -> DataFrame:
    from furrow.plans import experiment

    return experiment.holdout_evaluation(_t(spark, root, "field_train"), _settings())


def refit_predict(spark: SparkSession, root: str) -> DataFrame:
    from furrow.plans import experiment

    return experiment.refit_predict(_t(spark, root, "field_train"), _t(spark, root, "field_test"), _settings())


def submission_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from furrow.plans import experiment
    from furrow.session import new_scratch_path

    return experiment.submission(_t(spark, root, "field_train"), _t(spark, root, "field_test"),
                                 _t(spark, root, "submission_sample"), _settings(),
                                 out or new_scratch_path(spark, "submission"))


def evaluate_run(spark: SparkSession, root: str, out: str | None = None, benchmark: str = "smoke",
                 with_submission: bool = False) -> DataFrame:
    from furrow.plans import experiment
    from furrow.session import new_scratch_path

    out = out or new_scratch_path(spark, "experiment")
    field = _t(spark, root, "field_train")
    test = _t(spark, root, "field_test") if with_submission else None
    sample = _t(spark, root, "submission_sample") if with_submission else None
    return experiment.evaluate_run(spark, field, f"{out}/split", out, _settings(), benchmark=benchmark,
                                   test=test, sample=sample)


def template_evaluate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from furrow.plans.template import template_evaluate as run
    from furrow.session import new_scratch_path

    return run(spark, *(_t(spark, root, n) for n in PIT_BUNDLE), out or new_scratch_path(spark, "template"))


def template_classification_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from furrow.plans.template import template_classify
    from furrow.session import new_scratch_path

    return template_classify(*(_t(spark, root, n) for n in FIELD_BUNDLE), out or new_scratch_path(spark, "template"))


def learner_trials(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Several kinds of learner through one run: fitted, checked, scored and logged alike."""
    from furrow.plans import learners
    from furrow.session import new_scratch_path

    return learners.learner_trials(_t(spark, root, "field_train"), learners.standard_learners(),
                                   out or new_scratch_path(spark, "trials"))


# --- streams ------------------------------------------------------------------

def _stream_paths(spark: SparkSession, name: str, out: str | None) -> str:
    from furrow.session import new_scratch_path

    return out or new_scratch_path(spark, name)


def ledger_stream_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the ledger's lines into an append-only table; returns the table after all lines arrived."""
    from furrow.sources.tables import table_path
    from furrow.streaming import ledger as sl

    out = _stream_paths(spark, "ledger_stream", out)
    src = sl.read_stream(spark, table_path(root, "run_ledger"), sl.LEDGER_SCHEMA)
    sl.ingest(src, f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table")


def status_update_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply streamed status requests; the merged ledger is written as a new version under ``out``."""
    from furrow.sources.sinks import read_current, write_table
    from furrow.sources.tables import table_path
    from furrow.streaming import ledger as sl

    out = _stream_paths(spark, "status_stream", out)
    ledger_lines = _t(spark, root, "run_ledger")
    requests = sl.read_stream(spark, table_path(root, "status_updates"), sl.REQUEST_SCHEMA)
    sl.apply_requests(requests, ledger_lines, f"{out}/winners", f"{out}/rejected", f"{out}/checkpoint")
    write_table(sl.status_after_requests(spark, ledger_lines, f"{out}/winners"), f"{out}/ledger", force=True)
    return read_current(spark, f"{out}/ledger").select("project", "line_no", "run_id", "status", "requested_at")


def live_best_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from furrow.sources.tables import table_path
    from furrow.streaming import ledger as sl

    out = _stream_paths(spark, "live_best", out)
    src = sl.read_stream(spark, table_path(root, "run_ledger"), sl.LEDGER_SCHEMA)
    sl.live_best(src, f"{out}/state", f"{out}/checkpoint")
    return sl.live_best_result(spark, f"{out}/state")


def ledger_daily_activity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from furrow.sources.tables import table_path
    from furrow.streaming import ledger as sl

    out = _stream_paths(spark, "daily_activity", out)
    src = sl.read_stream(spark, table_path(root, "run_ledger"), sl.LEDGER_SCHEMA)
    sl.daily_activity(src, f"{out}/state", f"{out}/checkpoint")
    return sl.daily_activity_result(spark, f"{out}/state")


def streaming_leaderboard(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from furrow.operators.predictions import Holdout
    from furrow.sources.tables import table_path
    from furrow.streaming import leaderboard as sb
    from furrow.streaming.ledger import read_stream

    out = _stream_paths(spark, "stream_board", out)
    field = _t(spark, root, "field_train")
    hold = Holdout(field)
    hold.ids = hold.ids.persist()
    hold.truth = hold.truth.persist()
    src = read_stream(spark, table_path(root, "prediction_rows"), sb.LINE_SCHEMA)
    sb.maintain(matching_files(src), hold, f"{out}/tables", f"{out}/checkpoint")
    return sb.current(spark, f"{out}/tables")


def stream_scoring(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit and store the main model, then label the later delivery with the stored one as it streams in."""
    from dataclasses import replace

    from furrow.operators import models, stages
    from furrow.plans.experiment import inner_split
    from furrow.sources.tables import table_path
    from furrow.streaming import scoring
    from furrow.streaming.ledger import read_stream

    out = _stream_paths(spark, "stream_scoring", out)
    field = _t(spark, root, "field_train")
    known = field.where(parts.valid_label(presets.TARGET))
    learn, stop = inner_split(known)  # tells how many rounds to train; the stored model then learns from all rows
    rounds = models.fit_multiclass(learn, _settings(), eval_rows=stop).trees.kept
    model = models.fit_multiclass(known, replace(_settings(), rounds=rounds))
    stages.scoring_pipeline(model, scoring.CHANCES).save(f"{out}/model")
    delivery = read_stream(spark, table_path(root, "field_snapshot"), _t(spark, root, "field_snapshot").schema)
    scoring.score_stream(delivery, f"{out}/model", f"{out}/scores", f"{out}/checkpoint")
    return scoring.labelled(spark, f"{out}/scores")


# --- whole reports --------------------------------------------------------------

def data_profile_report(spark: SparkSession, root: str) -> DataFrame:
    from furrow.plans.reports import data_profile_report as report

    return report(spark, {n: _t(spark, root, n) for n in FIELD_BUNDLE + PIT_BUNDLE})


def ledger_report(spark: SparkSession, root: str) -> DataFrame:
    from furrow.plans.reports import ledger_report as report

    return report(_t(spark, root, "run_ledger"))


def benchmark_init(spark: SparkSession, root: str, out: str | None = None, force: bool = False) -> DataFrame:
    from furrow.plans.reports import benchmark_init as init
    from furrow.session import new_scratch_path

    return init(spark, _t(spark, root, "field_train"), out or new_scratch_path(spark, "benchmark"), force)


def split_store_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from furrow.plans.reports import split_store_roundtrip as roundtrip
    from furrow.session import new_scratch_path

    return roundtrip(spark, _t(spark, root, "field_train"), out or new_scratch_path(spark, "split_store"))


def digit_features(spark: SparkSession, root: str) -> DataFrame:
    return features.digit_features(_t(spark, root, "field_train"))


def feature_frame(spark: SparkSession, root: str) -> DataFrame:
    """The model's feature table for every holdout row, encodings fitted on the training part."""
    from furrow.operators import models

    field = _t(spark, root, "field_train")
    fitted = models.fit_features(parts.labelled_train_rows(field), models.FeaturePreset())
    return fitted.transform(parts.holdout_rows(field), target=None).select(presets.ID, *fitted.names)
