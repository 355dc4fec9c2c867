"""How well does a smoothed category-pair lookup predict the rare class on held-out rows?

Fit a pair encoding on training ids, score holdout ids by each class's
encoding relative to its prior, predict the best class and report recalls
and balanced accuracy.  It is the smallest end-to-end experiment: a scan,
one grouped fit, a broadcast lookup and an exact metric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow import presets
from furrow.functions.hashing import bucket_sql, in_holdout
from furrow.operators.joins import lookup_join
from furrow.operators.parts import labelled_unique_rows

ENCODING_LOOKUP_CLASSIFIER_SQL = f"""
-- Per-class recall of a smoothed (crop, stage) lookup classifier on the hash holdout.
WITH rows_ AS (
  SELECT DISTINCT * FROM field_train WHERE Irrigation_Need IN ('Low', 'Medium', 'High')
), uniq AS (
  SELECT * FROM rows_ WHERE id IN (SELECT id FROM rows_ GROUP BY id HAVING count(*) = 1)
), hashed AS (
  SELECT u.*, {bucket_sql('id')} AS bucket FROM uniq u
), train AS (SELECT * FROM hashed WHERE bucket >= 2000),
hold AS (SELECT * FROM hashed WHERE bucket < 2000),
tot AS (
  SELECT count_if(Irrigation_Need = 'Low') AS t0, count_if(Irrigation_Need = 'Medium') AS t1,
         count_if(Irrigation_Need = 'High') AS t2 FROM train
), pair AS (
  SELECT Crop_Type, Crop_Growth_Stage,
         count_if(Irrigation_Need = 'Low') AS n0, count_if(Irrigation_Need = 'Medium') AS n1,
         count_if(Irrigation_Need = 'High') AS n2
  FROM train WHERE Crop_Type IS NOT NULL AND Crop_Growth_Stage IS NOT NULL GROUP BY 1, 2
), pred AS (
  SELECT Crop_Type, Crop_Growth_Stage,
         CASE WHEN n0 * t1 >= n1 * t0 AND n0 * t2 >= n2 * t0 THEN 'Low'
              WHEN n1 * t2 >= n2 * t1 THEN 'Medium' ELSE 'High' END AS pred
  FROM pair, tot
), scored AS (
  SELECT h.Irrigation_Need AS truth, coalesce(p.pred, 'Low') AS pred
  FROM hold h LEFT JOIN pred p USING (Crop_Type, Crop_Growth_Stage)
), per AS (
  SELECT l.label, count(s.truth) AS support, count_if(s.truth = s.pred) AS hits
  FROM (VALUES ('Low'), ('Medium'), ('High')) l(label) LEFT JOIN scored s ON s.truth = l.label
  GROUP BY l.label
)
SELECT label, support::BIGINT AS support, hits::BIGINT AS hits,
       CASE WHEN support > 0 THEN hits::DOUBLE / support ELSE 0 END AS recall,
       (SELECT avg(hits::DOUBLE / support) FROM per WHERE support > 0) AS balanced_accuracy
FROM per
"""


def _best_class(counts: Sequence[str], totals: Sequence[str], labels: Sequence[str]):
    """Label maximising n_c / N_c, ties to the earlier label, compared exactly by cross-multiplication.

    The smoothed score enc_c / prior_c equals (n_c / prior_c + m) / (n + m), so
    its order over classes is the order of n_c / N_c.
    """
    k = len(labels)
    expr = None
    for i in range(k):
        cond = F.lit(True)
        for j in range(k):
            if j == i:
                continue
            lhs = F.col(counts[i]).cast("decimal(38,0)") * F.col(totals[j]).cast("decimal(38,0)")
            rhs = F.col(counts[j]).cast("decimal(38,0)") * F.col(totals[i]).cast("decimal(38,0)")
            cond = cond & ((lhs >= rhs) if j > i else (lhs > rhs))
        expr = F.when(cond, F.lit(labels[i])) if expr is None else expr.when(cond, F.lit(labels[i]))
    return expr.otherwise(F.lit(labels[-1]))


def encoding_lookup_classifier(
    field_train: DataFrame,
    pair: tuple[str, str] = ("Crop_Type", "Crop_Growth_Stage"),
    id_col: str = presets.ID,
    target: str = presets.TARGET,
    labels: Sequence[str] = presets.LABELS,
    fraction: float = presets.HOLDOUT_FRACTION,
) -> DataFrame:
    """Per class: label, support, hits, recall and the balanced accuracy over classes with support."""
    rows = labelled_unique_rows(field_train, id_col, target, labels).select(id_col, *pair, target)
    hold = in_holdout(id_col, fraction)
    train, holdout = rows.where(~hold), rows.where(hold)
    totals = train.agg(*[F.count_if(F.col(target) == lab).alias(f"_t{i}") for i, lab in enumerate(labels)])
    per_pair = (
        train.where(F.col(pair[0]).isNotNull() & F.col(pair[1]).isNotNull())
        .groupBy(*pair)
        .agg(*[F.count_if(F.col(target) == lab).alias(f"_n{i}") for i, lab in enumerate(labels)])
        .crossJoin(F.broadcast(totals))
    )
    k = len(labels)
    lookup = per_pair.select(*pair, _best_class([f"_n{i}" for i in range(k)], [f"_t{i}" for i in range(k)],
                                                labels).alias("_pred"))
    scored = lookup_join(holdout, lookup, list(pair), "left").select(
        F.col(target).alias("truth"), F.coalesce(F.col("_pred"), F.lit(labels[0])).alias("pred"))
    agg = scored.agg(*[
        x for i, lab in enumerate(labels) for x in (
            F.count_if(F.col("truth") == lab).alias(f"_s{i}"),
            F.count_if((F.col("truth") == lab) & (F.col("pred") == lab)).alias(f"_h{i}"),
        )
    ])
    per_class = agg.select(F.inline(F.array(*[
        F.struct(F.lit(lab).alias("label"), F.col(f"_s{i}").alias("support"), F.col(f"_h{i}").alias("hits"))
        for i, lab in enumerate(labels)
    ])))
    recall = F.when(F.col("support") > 0, F.col("hits") / F.col("support")).otherwise(F.lit(0.0))
    per_class = per_class.withColumn("recall", recall)
    ba = per_class.where(F.col("support") > 0).agg(F.avg("recall").alias("balanced_accuracy"))
    return per_class.crossJoin(ba).select("label", "support", "hits", "recall", "balanced_accuracy")
