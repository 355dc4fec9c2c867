"""Reproducible splits: hash holdout, exact stratified splits and nested subsets.

Stratified membership never depends on partitioning or row order: rows of a
class are ranked by a seeded 64-bit hash of the id (ties by id) and the first
``quota`` rows are taken.  The last of them is found without a window over a
whole class: rows are counted per (class, hash prefix), which gives a table
whose size is bounded by the number of prefixes, not by the data, and only the
prefix in which the quota ends is ranked row by row.  Every other row is then
compared with that last one, so membership needs no join.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from furrow import presets
from furrow.functions.hashing import bucket_sql, holdout_threshold, id_bucket
from furrow.operators.parts import labelled_ids
from furrow.session import stored

DEFAULT_PREFIX_BITS = 16


def hash_split(df: DataFrame, id_col: str = presets.ID, fraction: float = presets.HOLDOUT_FRACTION) -> DataFrame:
    """One row per distinct id: id, bucket and part ('valid' below the threshold, else 'train').

    Fails when either part would be empty; the check reads only the id column.
    """
    threshold = holdout_threshold(fraction)
    parts = (
        df.select(id_col).distinct()
        .withColumn("bucket", id_bucket(id_col))
        .withColumn("part", F.when(F.col("bucket") < threshold, F.lit("valid")).otherwise(F.lit("train")))
    )
    counts = parts.agg(
        F.count_if(F.col("part") == "valid").alias("valid"),
        F.count_if(F.col("part") == "train").alias("train"),
    ).first()
    if not counts["valid"] or not counts["train"]:
        raise ValueError(f"hash split at fraction {fraction} leaves a part empty: {counts.asDict()}")
    return parts


def class_quotas(counts: Mapping[str, int], size: int, labels: Sequence[str]) -> dict[str, int]:
    """Split ``size`` places over classes in proportion to ``counts`` by largest remainder.

    Class c of N rows gets floor(size * n_c / N); leftover places go one each
    to the largest remainders, ties to the earlier label.
    """
    total = sum(counts.get(lab, 0) for lab in labels)
    if total == 0:
        return {lab: 0 for lab in labels}
    base = {lab: size * counts.get(lab, 0) // total for lab in labels}
    rema = {lab: size * counts.get(lab, 0) % total for lab in labels}
    leftover = size - sum(base.values())
    order = sorted(range(len(labels)), key=lambda i: (-rema[labels[i]], i))
    for i in order[:leftover]:
        base[labels[i]] += 1
    return base


def _class_counts(rows: DataFrame, label_col: str) -> dict[str, int]:
    return {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}


def last_chosen(
    rows: DataFrame,
    quotas: Mapping[str, int],
    seed: int,
    id_col: str = presets.ID,
    label_col: str = "label",
    prefix_bits: int = DEFAULT_PREFIX_BITS,
) -> dict[str, Row]:
    """For each class the ``quotas[class]``-th of its rows (``_h``, ``_id``) by seeded id hash, ties by id.

    Classes with fewer rows are left out.  ``rows`` must carry one row per id and is read twice.
    """
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    keyed = rows.select(F.col(label_col).alias("_label"), F.col(id_col).alias("_id"), h.alias("_h")).withColumn(
        "_p", F.shiftright(F.col("_h"), 64 - prefix_bits))
    quota_map = F.create_map(*[x for lab, q in quotas.items() for x in (F.lit(lab), F.lit(int(q)))])
    # Per (class, prefix) counts: at most len(quotas) * 2^prefix_bits rows.
    cum = Window.partitionBy("_label").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    boundary = (
        keyed.groupBy("_label", "_p").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_left", quota_map[F.col("_label")] - F.coalesce(F.sum("_n").over(cum), F.lit(0)))
        .where((F.col("_left") > 0) & (F.col("_left") <= F.col("_n")))
        .select("_label", "_p", "_left")
    )
    rank = Window.partitionBy("_label").orderBy("_h", "_id")
    found = keyed.join(F.broadcast(boundary), ["_label", "_p"]).withColumn("_rank", F.row_number().over(rank))
    return {r["_label"]: r for r in found.where("_rank = _left").collect()}


def is_chosen(last: Mapping[str, Row], quotas: Mapping[str, int], seed: int, id_col: str = presets.ID,
              label_col: str = "label") -> Column:
    """Whether a row is among its class's first ones, up to that of ``last_chosen``."""
    h, i = F.xxhash64(F.lit(seed), F.col(id_col)), F.col(id_col)
    chosen = F.lit(False)
    for lab, quota in quotas.items():
        inside = F.lit(quota > 0)
        if lab in last:
            end = last[lab]
            tie = i.isNull() if end["_id"] is None else F.coalesce(i <= F.lit(end["_id"]), F.lit(True))
            inside = (h < F.lit(end["_h"])) | ((h == F.lit(end["_h"])) & tie)
        chosen = F.when(F.col(label_col) == lab, inside).otherwise(chosen)
    return chosen


def stratified_assign(
    rows: DataFrame,
    quotas: Mapping[str, int],
    seed: int,
    id_col: str = presets.ID,
    label_col: str = "label",
    flag: str = "selected",
    prefix_bits: int = DEFAULT_PREFIX_BITS,
) -> DataFrame:
    """Mark, per class, the ``quotas[class]`` rows of smallest seeded id hash.

    ``rows`` must carry one row per id; store it if it is expensive, since it
    is read three times (counts, boundary, assignment).
    """
    last = last_chosen(rows, quotas, seed, id_col, label_col, prefix_bits)
    return rows.withColumn(flag, is_chosen(last, quotas, seed, id_col, label_col))


def _exact_size(fraction: float, n: int) -> int:
    return math.ceil(Fraction(str(fraction)) * n)


def validation_quotas(rows: DataFrame, fraction: float, label_col: str = "label",
                      labels: Sequence[str] = presets.LABELS) -> dict[str, int]:
    """Validation rows of each class when ceil(``fraction`` N) of all N rows are taken."""
    counts = _class_counts(rows, label_col)
    return class_quotas(counts, _exact_size(fraction, sum(counts.values())), labels)


def stratified_parts(
    rows: DataFrame,
    fraction: float,
    seed: int,
    id_col: str = presets.ID,
    label_col: str = "label",
    labels: Sequence[str] = presets.LABELS,
) -> DataFrame:
    """``rows`` (one per id, with ``label_col``) plus ``part``: 'valid' for a stratified ceil(fraction N), else 'train'."""
    rows = stored(rows, "labelled_ids")
    quotas = validation_quotas(rows, fraction, label_col, labels)
    marked = stratified_assign(rows, quotas, seed, id_col, label_col, "_valid")
    return marked.withColumn("part", F.when(F.col("_valid"), F.lit("valid")).otherwise(F.lit("train"))).drop("_valid")


def stratified_split(
    df: DataFrame,
    fraction: float = presets.HOLDOUT_FRACTION,
    seed: int = presets.SPLIT_SEED,
    id_col: str = presets.ID,
    target: str = presets.TARGET,
    labels: Sequence[str] = presets.LABELS,
) -> DataFrame:
    """Seeded, exact-size, class-preserving holdout of the uniquely labelled rows: id, label, part."""
    rows = labelled_ids(df, id_col, target, labels).where("single").select(id_col, "label")
    return stratified_parts(rows, fraction, seed, id_col, "label", labels)


def stratified_sample(
    rows: DataFrame,
    n: int,
    seed: int,
    id_col: str = presets.ID,
    label_col: str = "label",
    labels: Sequence[str] = presets.LABELS,
    flag: str = "selected",
) -> DataFrame:
    """``rows`` plus ``flag``: a class-preserving choice of exactly n rows (all rows when there are no more).

    ``rows`` are read several times, so they should come from a stored table.
    """
    counts = _class_counts(rows, label_col)
    total = sum(counts.values())
    if total <= n:
        return rows.withColumn(flag, F.lit(True))
    quotas = class_quotas(counts, n, labels)
    return stratified_assign(rows, quotas, seed, id_col, label_col, flag)


def stratified_subset(
    df: DataFrame,
    n: int = presets.SMOKE_TRAIN_ROWS,
    seed: int = presets.SPLIT_SEED + 1,
    split_seed: int = presets.SPLIT_SEED,
    fraction: float = presets.HOLDOUT_FRACTION,
    id_col: str = presets.ID,
    target: str = presets.TARGET,
    labels: Sequence[str] = presets.LABELS,
) -> DataFrame:
    """Class-preserving subset of n ids of the stratified split's train part: id, label."""
    split = stratified_split(df, fraction, split_seed, id_col, target, labels)
    train = split.where(F.col("part") == "train").select(id_col, "label")
    return stratified_sample(train, n, seed, id_col, "label", labels).where("selected").select(id_col, "label")


def benchmark_split_with_labels(
    df: DataFrame,
    fraction: float = presets.HOLDOUT_FRACTION,
    seed: int = presets.SPLIT_SEED,
    smoke_train_rows: int = presets.SMOKE_TRAIN_ROWS,
    smoke_valid_rows: int = presets.SMOKE_VALID_ROWS,
    id_col: str = presets.ID,
    target: str = presets.TARGET,
    labels: Sequence[str] = presets.LABELS,
) -> DataFrame:
    """Full split with a smoke subset nested in each side: id, label, benchmark_split, smoke_split."""
    full = stratified_split(df, fraction, seed, id_col, target, labels)
    sides = []
    for part, n, side_seed in (("train", smoke_train_rows, seed + 1), ("valid", smoke_valid_rows, seed + 2)):
        side = full.where(F.col("part") == part).select(id_col, "label")
        marked = stratified_sample(side, n, side_seed, id_col, "label", labels, "_smoke")
        sides.append(
            marked.select(
                F.col(id_col), F.col("label"), F.lit(part).alias("benchmark_split"),
                F.when(F.col("_smoke"), F.lit(part)).otherwise(F.lit("unused")).alias("smoke_split"),
            )
        )
    return sides[0].unionByName(sides[1])


def benchmark_split_table(df: DataFrame, **kwargs) -> DataFrame:
    """The benchmark's split table: id, benchmark_split, smoke_split."""
    return benchmark_split_with_labels(df, **kwargs).select(presets.ID, "benchmark_split", "smoke_split")


def split_balance(split_with_labels: DataFrame, labels: Sequence[str] = presets.LABELS) -> DataFrame:
    """Rows and class shares (6 decimals) per benchmark and part; 'unused' rows are left out."""
    long = split_with_labels.select(
        "label",
        F.explode(F.array(
            F.struct(F.lit("full").alias("benchmark"), F.col("benchmark_split").alias("part")),
            F.struct(F.lit("smoke").alias("benchmark"), F.col("smoke_split").alias("part")),
        )).alias("s"),
    ).select("label", "s.benchmark", "s.part").where(F.col("part") != "unused")
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col("label") == lab).alias(f"_n{i}") for i, lab in enumerate(labels)
    ]
    out = long.groupBy("benchmark", "part").agg(*aggs)
    names = ["share_low", "share_medium", "share_high"] if len(labels) == 3 else [f"share_{lab.lower()}" for lab in labels]
    return out.select(
        "benchmark", "part", "rows",
        *[F.round(F.col(f"_n{i}") / F.col("rows"), 6).alias(names[i]) for i in range(len(labels))],
    )


def prediction_template(df: DataFrame, id_col: str = presets.ID, target: str = presets.TARGET,
                        labels: Sequence[str] = presets.LABELS,
                        fraction: float = presets.HOLDOUT_FRACTION) -> DataFrame:
    """A valid prediction set for the holdout: every holdout id once, with the first label."""
    from furrow.operators.parts import holdout_ids

    return holdout_ids(df, id_col, fraction).select(F.col(id_col), F.lit(labels[0]).alias(target))


HASH_SPLIT_SQL = f"""
-- Every distinct id with its hash bucket and part.
SELECT id, {bucket_sql('id')}::BIGINT AS bucket,
       CASE WHEN {bucket_sql('id')} < 2000 THEN 'valid' ELSE 'train' END AS part
FROM (SELECT DISTINCT id FROM field_train)
"""

BENCHMARK_PART_SQL = f"""
-- Every labelled row whose id falls in the hash holdout.
SELECT * FROM field_train WHERE {bucket_sql('id')} < 2000
"""

PREDICTION_TEMPLATE_SQL = f"""
-- Every holdout id once, with the first label.
SELECT DISTINCT id, 'Low' AS Irrigation_Need FROM field_train WHERE {bucket_sql('id')} < 2000
"""
