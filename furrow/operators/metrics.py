"""Classification and regression metrics as aggregations over (truth, prediction) rows.

All metrics are computed from integer counts per group, so they are exact
and additive: the shuffle carries one record per (group, truth, prediction)
and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow import presets


def confusion_counts(
    scored: DataFrame,
    group_cols: Sequence[str],
    truth: str = "truth",
    pred: str = "pred",
    labels: Sequence[str] = presets.LABELS,
) -> DataFrame:
    """All label pairs per group, zero-filled: group..., truth, predicted, ids."""
    counts = scored.groupBy(*group_cols, F.col(truth).alias("truth"), F.col(pred).alias("predicted")).agg(
        F.count(F.lit(1)).alias("ids"))
    pairs = F.inline(F.array(*[
        F.struct(F.lit(a).alias("truth"), F.lit(b).alias("predicted")) for a in labels for b in labels
    ]))
    grid = scored.select(*group_cols).distinct().select(*group_cols, pairs)
    return (
        grid.join(counts, [*group_cols, "truth", "predicted"], "left")
        .select(*group_cols, "truth", "predicted", F.coalesce(F.col("ids"), F.lit(0)).cast("long").alias("ids"))
    )


def class_report(
    scored: DataFrame,
    group_cols: Sequence[str],
    truth: str = "truth",
    pred: str = "pred",
    labels: Sequence[str] = presets.LABELS,
) -> DataFrame:
    """Per (group, declared label): support, predicted, hits, precision, recall, f1 (0 for a 0 denominator)."""
    long = scored.select(*group_cols, F.col(truth).alias("_t"), F.col(pred).alias("_p"))
    per_label = [
        F.struct(
            F.lit(lab).alias("label"),
            (F.col("_t") == lab).cast("long").alias("s"),
            (F.col("_p") == lab).cast("long").alias("p"),
            ((F.col("_t") == lab) & (F.col("_p") == lab)).cast("long").alias("h"),
        )
        for lab in labels
    ]
    agg = (
        long.select(*group_cols, F.inline(F.array(*per_label)))
        .groupBy(*group_cols, "label")
        .agg(F.sum(F.coalesce("s", F.lit(0))).alias("support"),
             F.sum(F.coalesce("p", F.lit(0))).alias("predicted"),
             F.sum(F.coalesce("h", F.lit(0))).alias("hits"))
    )

    def ratio(num, den):
        return F.when(F.col(den) > 0, F.col(num) / F.col(den)).otherwise(F.lit(0.0))

    precision, recall = ratio("hits", "predicted"), ratio("hits", "support")
    return agg.select(
        *group_cols, "label", "support", "predicted", "hits",
        precision.alias("precision"), recall.alias("recall"),
        F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0)).alias("f1"),
    )


def recall_summary(
    scored: DataFrame,
    group_cols: Sequence[str],
    truth: str = "truth",
    pred: str = "pred",
    labels: Sequence[str] = presets.LABELS,
    recall_names: Sequence[str] = ("recall_low", "recall_medium", "recall_high"),
) -> DataFrame:
    """Per group: rows scored, balanced accuracy (mean recall over classes present) and each class's recall."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, lab in enumerate(labels):
        aggs.append(F.count_if(F.col(truth) == lab).alias(f"_s{i}"))
        aggs.append(F.count_if((F.col(truth) == lab) & (F.col(pred) == lab)).alias(f"_h{i}"))
    agg = scored.groupBy(*group_cols).agg(*aggs)
    recalls = [F.when(F.col(f"_s{i}") > 0, F.col(f"_h{i}") / F.col(f"_s{i}")).otherwise(F.lit(0.0))
               for i in range(len(labels))]
    present = sum((F.col(f"_s{i}") > 0).cast("int") for i in range(len(labels)))
    summed = sum(F.when(F.col(f"_s{i}") > 0, recalls[i]).otherwise(F.lit(0.0)) for i in range(len(labels)))
    return agg.select(
        *group_cols, "rows",
        F.when(present > 0, summed / present).alias("balanced_accuracy"),
        *[recalls[i].alias(recall_names[i]) for i in range(len(labels))],
    )


def accuracy(scored: DataFrame, group_cols: Sequence[str], truth: str = "truth", pred: str = "pred") -> DataFrame:
    """Per group: rows scored and the share predicted exactly right."""
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col(truth).eqNullSafe(F.col(pred)).cast("double")).alias("accuracy"),
    )


def regression_errors(df: DataFrame, y: str, yhat: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """rows, mean absolute error and root mean squared error over rows where both values are present."""
    e = F.col(y).cast("double") - F.col(yhat).cast("double")
    return (
        df.where(F.col(y).isNotNull() & F.col(yhat).isNotNull())
        .groupBy(*group_cols)
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"))
    )
