"""Class-weighted boosted-tree models on the field preset features.

Encodings and class weights are fitted on all training rows.  Features are one projection plus joins of the fitted
encodings; they are computed for the seeded sample of rows that a booster learns from and for the rows to score.
Text columns reach the trees as target encodings: ordered ones for the rows to learn from, so that no row sees its own
label, and those of the whole training part for the rows to score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow import presets
from furrow.functions.hashing import bucket_sql
from furrow.functions.probability import argmax_label, normalize
from furrow.operators import encoders, features
from furrow.operators.boosting import BoostSettings, Trees, bounded, fit_trees, score_rows
from furrow.operators.ordered_encoding import add_chosen_encodings
from furrow.session import compiled_stage_limit, stored


def class_counts(rows: DataFrame, target: str, labels: Sequence[str]) -> dict[str, int]:
    got = {r[0]: r[1] for r in rows.where(F.col(target).isin(*labels)).groupBy(target).count().collect()}
    return {lab: got.get(lab, 0) for lab in labels}


def balanced_weights(counts: dict[str, int], boost: dict[str, float] | None = None) -> dict[str, float]:
    """N / (K n_c) per class, times an optional per-class multiplier; a class without rows is an error."""
    empty = [lab for lab, n in counts.items() if n == 0]
    if empty:
        raise ValueError(f"classes without training rows: {empty}")
    total, k = sum(counts.values()), len(counts)
    w = {lab: total / (k * n) for lab, n in counts.items()}
    for lab, m in (boost or {}).items():
        w[lab] *= m
    return w


def class_weights(train: DataFrame, target: str = presets.TARGET, labels: Sequence[str] = presets.LABELS,
                  high_multiplier: float = 10.0) -> DataFrame:
    """scheme, label, rows and weight for the multiclass model and both adjacent-pair models."""
    counts = class_counts(train, target, labels)
    rows = []
    multi = balanced_weights(counts, {labels[-1]: high_multiplier})
    rows += [("multiclass", lab, counts[lab], multi[lab]) for lab in labels]
    for scheme, pair in (("low_medium", labels[0:2]), ("medium_high", labels[1:3])):
        w = balanced_weights({lab: counts[lab] for lab in pair})
        rows += [(scheme, lab, counts[lab], w[lab]) for lab in pair]
    return train.sparkSession.createDataFrame(rows, "scheme string, label string, rows bigint, weight double")


def majority_label(train: DataFrame, target: str = presets.TARGET, labels: Sequence[str] = presets.LABELS) -> DataFrame:
    """One row: the label with most rows, ties to the earlier label."""
    order = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(i))])
    counts = train.where(F.col(target).isin(*labels)).groupBy(target).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min_by(target, F.struct(-F.col("n"), order[F.col(target)])).alias(target))


def constant_baseline(train: DataFrame, ids: DataFrame, target: str = presets.TARGET,
                      labels: Sequence[str] = presets.LABELS) -> DataFrame:
    """Every id with the majority label of ``train``."""
    return ids.crossJoin(F.broadcast(majority_label(train, target, labels)))


# --- features ---------------------------------------------------------------


@dataclass
class FeaturePreset:
    """Which engineered features feed the model."""

    flags: bool = True
    logits: bool = True
    interactions: bool = True
    digits: bool = True
    ratios: bool = False
    single_encodings: Sequence[str] = presets.CATEGORICALS
    pair_encodings: Sequence[tuple[str, str]] = presets.ENCODING_PAIRS
    labels: Sequence[str] = presets.LABELS


# The baseline's feature sets: stored columns only, and with the stage code and three ratios.
BASELINE_PRESETS = {
    "raw": FeaturePreset(flags=False, logits=False, interactions=False, digits=False, pair_encodings=()),
    "domain_v1": FeaturePreset(flags=False, logits=False, interactions=False, digits=False, ratios=True,
                               pair_encodings=()),
}


def engineered(df: DataFrame, preset: FeaturePreset, id_col: str = presets.ID,
               target: str | None = presets.TARGET, keep: Sequence[str] = ()) -> DataFrame:
    cols = [F.col(id_col)] + ([F.col(target)] if target and target in df.columns else [])
    cols += [F.col(c) for c in keep]
    cols += [F.col(c) for c in presets.CATEGORICALS] + [F.col(c).cast("double").alias(c) for c in presets.MEASURES]
    if preset.flags:
        cols += [c.cast("double") for c in features.threshold_flag_columns()]
    if preset.logits:
        cols += features.linear_score_columns()
    if preset.interactions:
        cols += features.interaction_columns()
    if preset.digits:
        cols += [c.cast("double") for c in features.digit_columns()]
    if preset.ratios:
        cols += features.domain_v1_columns()
    return df.select(*cols)


@dataclass
class FittedFeatures:
    """Encodings fitted on training rows, and the names of the numeric features they produce."""

    preset: FeaturePreset
    tables: DataFrame | None
    small: bool = True
    names: list[str] = field(default_factory=list)

    def pairs(self):
        return [tuple(p) for p in self.preset.pair_encodings]

    def singles(self):
        return [(c,) for c in self.preset.single_encodings]

    def transform(self, df: DataFrame, id_col: str = presets.ID, target: str | None = presets.TARGET,
                  keep: Sequence[str] = (), encoded: bool = False) -> DataFrame:
        """All features of ``df``; with ``encoded``, its single-column encodings are there already and kept.

        The encodings are joined first, while the rows are still narrow.
        """
        key_sets = self.pairs() if encoded else self.singles() + self.pairs()
        out = spread(df)
        if key_sets:
            apply = encoders.look_up_encodings if self.small else encoders.apply_target_encodings
            out = apply(out, self.tables, key_sets, self.preset.labels)
        return engineered(out, self.preset, id_col, target,
                          [*keep, *self.encoding_names(self.singles() + self.pairs())])

    def encoding_names(self, key_sets) -> list[str]:
        return [f"{encoders.key_set_name(c)}_te_{lab}" for c in key_sets for lab in self.preset.labels]


def spread(df: DataFrame) -> DataFrame:
    """``df`` on every core: small tables often arrive in one partition, and wide features are slow to compute."""
    n = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df


def fit_features(train: DataFrame, preset: FeaturePreset, target: str = presets.TARGET) -> FittedFeatures:
    """Fit the encodings; their table is stored, as every later use reads it again."""
    key_sets = encoders.single_key_sets(preset.single_encodings) + encoders.pair_key_sets(preset.pair_encodings)
    fitted = FittedFeatures(preset, None)
    if key_sets:
        fitted.tables = stored(encoders.fit_target_encodings(train, key_sets, target, preset.labels), "encodings")
        fitted.small = fitted.tables.count() <= encoders.BROADCAST_MAX_ROWS
    skip = {presets.ID, target, *presets.CATEGORICALS}
    fitted.names = [c for c in engineered(train.limit(0), preset, target=target).columns if c not in skip]
    fitted.names += fitted.encoding_names(fitted.singles() + fitted.pairs())
    return fitted


# --- boosters ---------------------------------------------------------------


@dataclass
class ClassModel:
    """A booster over a fitted feature set; scores the probability of each class."""

    fitted: FittedFeatures
    classes: Sequence[str]
    trees: Trees

    def probabilities(self, df: DataFrame, id_col: str = presets.ID) -> DataFrame:
        """id and ``pos_<class>`` for every row of ``df``."""
        rows = self.fitted.transform(df, id_col, target=None)
        return score_rows(rows, id_col, self.fitted.names, self.trees, [f"pos_{c}" for c in self.classes])


def fit_classes(
    train: DataFrame,
    groups: Sequence[Sequence[str]],
    weights: dict[str, float],
    settings: BoostSettings,
    preset: FeaturePreset | None = None,
    eval_rows: DataFrame | None = None,
    target: str = presets.TARGET,
) -> ClassModel:
    """One booster whose classes are the ``groups`` of labels, on weighted rows with encodings fitted on ``train``."""
    with compiled_stage_limit(train.sparkSession):
        fitted = fit_features(train, preset or FeaturePreset(), target)
        labels = fitted.preset.labels
        counts = class_counts(train, target, labels)
        total = sum(counts.values())
        number = F.create_map(*[x for n, g in enumerate(groups) for lab in g for x in (F.lit(lab), F.lit(n))])
        weight = F.create_map(*[x for lab, w in weights.items() for x in (F.lit(lab), F.lit(float(w)))])

        def prepared(rows: DataFrame, encoded: bool) -> DataFrame:
            out = fitted.transform(rows, target=target, encoded=encoded)
            return out.withColumns({"class_": number[F.col(target)], "weight_": weight[F.col(target)]})

        sample = bounded(train, settings.max_rows, settings.seed, total)
        if fitted.preset.single_encodings:
            sample = add_chosen_encodings(stored(sample, "sample"), train, fitted.preset.single_encodings, target=target,
                                          labels=labels, priors={lab: n / total for lab, n in counts.items()})
        sample = prepared(sample, bool(fitted.preset.single_encodings))
        if eval_rows is not None:
            eval_rows = prepared(bounded(eval_rows, settings.max_rows // 4, settings.seed, eval_rows.count()), False)
        trees = fit_trees(sample, fitted.names, len(groups), settings, eval_rows)
    return ClassModel(fitted, ["_".join(g) for g in groups], trees)


def fit_multiclass(train: DataFrame, settings: BoostSettings, preset: FeaturePreset | None = None,
                   eval_rows: DataFrame | None = None, high_multiplier: float = 10.0,
                   target: str = presets.TARGET, labels: Sequence[str] = presets.LABELS) -> ClassModel:
    weights = balanced_weights(class_counts(train, target, labels), {labels[-1]: high_multiplier})
    return fit_classes(train, [[lab] for lab in labels], weights, settings, preset, eval_rows, target)


def multiclass_probabilities(model: ClassModel, rows: DataFrame, id_col: str = presets.ID,
                             labels: Sequence[str] = presets.LABELS) -> DataFrame:
    """id, p_low, p_medium, p_high, averaged over an id's rows."""
    per_id = model.probabilities(rows, id_col).groupBy(id_col).agg(
        *[F.avg(f"pos_{lab}").alias(f"pos_{lab}") for lab in labels])
    p = normalize([f"pos_{lab}" for lab in labels])
    return per_id.select(id_col, *[c.alias(n) for c, n in zip(p, ("p_low", "p_medium", "p_high"))])


def _at_most(settings: BoostSettings, rounds: int = 600) -> BoostSettings:
    return replace(settings, rounds=min(settings.rounds, rounds))


def fit_pair_specialist(train: DataFrame, pair: Sequence[str], settings: BoostSettings,
                        preset: FeaturePreset | None = None, eval_rows: DataFrame | None = None,
                        target: str = presets.TARGET) -> ClassModel:
    """Binary booster on the rows of two adjacent classes (the later one positive), encodings refit on them."""
    rows = train.where(F.col(target).isin(*pair))
    ev = eval_rows.where(F.col(target).isin(*pair)) if eval_rows is not None else None
    weights = balanced_weights(class_counts(rows, target, pair))
    return fit_classes(rows, [[lab] for lab in pair], weights, _at_most(settings), preset, ev, target)


def specialist_probability(model: ClassModel, rows: DataFrame, out: str, id_col: str = presets.ID) -> DataFrame:
    """id and the probability of the model's last class, averaged over an id's rows."""
    return model.probabilities(rows, id_col).groupBy(id_col).agg(F.avg(f"pos_{model.classes[-1]}").alias(out))


def fit_cumulative(train: DataFrame, positive: Sequence[str], settings: BoostSettings,
                   preset: FeaturePreset | None = None, eval_rows: DataFrame | None = None,
                   target: str = presets.TARGET, labels: Sequence[str] = presets.LABELS) -> ClassModel:
    """Binary booster on all rows, the labels ``positive`` against the others, with balanced binary weights."""
    counts = class_counts(train, target, labels)
    negative = [lab for lab in labels if lab not in positive]
    sides = balanced_weights({"pos": sum(counts[lab] for lab in positive), "neg": sum(counts[lab] for lab in negative)})
    weights = {lab: sides["pos" if lab in positive else "neg"] for lab in labels}
    return fit_classes(train, [negative, list(positive)], weights, _at_most(settings), preset, eval_rows, target)


def boosted_baseline(train: DataFrame, rows: DataFrame, feature_set: str, settings: BoostSettings,
                     eval_rows: DataFrame | None = None, id_col: str = presets.ID, target: str = presets.TARGET,
                     labels: Sequence[str] = presets.LABELS) -> DataFrame:
    """Class-balanced booster on the ``raw`` or the lightly engineered ``domain_v1`` features.

    Returns feature_set, id and the argmax label, one row per id of ``rows``.
    """
    model = fit_classes(train, [[lab] for lab in labels], balanced_weights(class_counts(train, target, labels)),
                        _at_most(settings), BASELINE_PRESETS[feature_set], eval_rows, target)
    p = multiclass_probabilities(model, rows, id_col, labels)
    return p.select(F.lit(feature_set).alias("feature_set"), id_col,
                    argmax_label(["p_low", "p_medium", "p_high"], labels).alias(target))


CONSTANT_BASELINE_SQL = f"""
-- Every holdout id with the majority label of the training part (ties to the earlier label).
WITH tr AS (SELECT * FROM field_train WHERE {bucket_sql('id')} >= 2000),
c AS (
  SELECT Irrigation_Need AS label, count(*) AS n,
         CASE Irrigation_Need WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END AS o
  FROM tr WHERE Irrigation_Need IN ('Low', 'Medium', 'High') GROUP BY 1
), m AS (SELECT label FROM c ORDER BY n DESC, o LIMIT 1)
SELECT DISTINCT f.id, m.label AS Irrigation_Need FROM field_train f, m WHERE {bucket_sql('f.id')} < 2000
"""

CLASS_WEIGHTS_SQL = f"""
-- Balanced class weights of the multiclass (High x 10) and both adjacent-pair schemes.
WITH c AS (
  SELECT Irrigation_Need AS label, count(*) AS n FROM field_train
  WHERE {bucket_sql('id')} >= 2000 AND Irrigation_Need IN ('Low', 'Medium', 'High') GROUP BY 1
), t AS (SELECT sum(n) AS total FROM c)
SELECT 'multiclass' AS scheme, label, n::BIGINT AS rows,
       total / (3.0 * n) * CASE WHEN label = 'High' THEN 10 ELSE 1 END AS weight
FROM c, t
UNION ALL
SELECT 'low_medium', label, n::BIGINT, (SELECT sum(n) FROM c WHERE label IN ('Low', 'Medium')) / (2.0 * n)
FROM c WHERE label IN ('Low', 'Medium')
UNION ALL
SELECT 'medium_high', label, n::BIGINT, (SELECT sum(n) FROM c WHERE label IN ('Medium', 'High')) / (2.0 * n)
FROM c WHERE label IN ('Medium', 'High')
"""
