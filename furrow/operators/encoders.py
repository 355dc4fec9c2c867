"""Fitted encodings: smoothed target encodings, group context and level counts.

Each fit is one aggregation by (key_set, level_1, level_2).  Rows are counted
per level combination before the shuffle, in the task that reads them, so a
hot level costs no more than a rare one.  Fitted tables are joined back to other rows
with a size-checked broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from furrow import presets
from furrow.functions.hashing import bucket_sql
from furrow.operators.features import ordered_code
from furrow.operators.joins import BROADCAST_MAX_ROWS, lookup_join, measure

KeySet = tuple[str, ...]

TARGET_ENCODING_SQL = """
-- Smoothed per-level class shares of each text column, over rows with a usable label.
WITH fit AS (
  SELECT * FROM field_train WHERE Irrigation_Need IN ('Low', 'Medium', 'High')
), priors AS (
  SELECT count_if(Irrigation_Need = 'Low')::DOUBLE / count(*) AS p_low,
         count_if(Irrigation_Need = 'Medium')::DOUBLE / count(*) AS p_medium,
         count_if(Irrigation_Need = 'High')::DOUBLE / count(*) AS p_high
  FROM fit
), long AS (
  SELECT u.column_name AS "column", u.level, f.Irrigation_Need AS label
  FROM fit f, LATERAL (VALUES
    ('Soil_Type', f.Soil_Type), ('Crop_Type', f.Crop_Type), ('Crop_Growth_Stage', f.Crop_Growth_Stage),
    ('Season', f.Season), ('Irrigation_Type', f.Irrigation_Type), ('Water_Source', f.Water_Source),
    ('Mulching_Used', f.Mulching_Used), ('Region', f.Region)) AS u(column_name, level)
), agg AS (
  SELECT "column", level, count(*) AS n,
         count_if(label = 'Low') AS n_low, count_if(label = 'Medium') AS n_medium, count_if(label = 'High') AS n_high
  FROM long GROUP BY "column", level
)
SELECT "column", level, n::BIGINT AS rows,
       (n_low + 10 * p_low) / (n + 10) AS te_Low,
       (n_medium + 10 * p_medium) / (n + 10) AS te_Medium,
       (n_high + 10 * p_high) / (n + 10) AS te_High
FROM agg, priors
"""


def key_set_name(cols: KeySet, sep: str = "_") -> str:
    return sep.join(cols)


def _level(col: str | None) -> Column:
    return F.col(col).cast("string") if col else F.lit(None).cast("string")


def _expand(df: DataFrame, key_sets: Sequence[tuple[str, KeySet]], extra: Sequence[Column | str]) -> DataFrame:
    """One row per (input row, key set): key_set, level_1, level_2 and the ``extra`` columns."""
    entries = [
        F.struct(
            F.lit(name).alias("key_set"),
            _level(cols[0]).alias("level_1"),
            _level(cols[1] if len(cols) > 1 else None).alias("level_2"),
        )
        for name, cols in key_sets
    ]
    return df.select(*extra, F.inline(F.array(*entries)))


def _count_levels(key_sets: Sequence[tuple[str, Sequence[int]]]):
    """Rows of each batch per key set, level combination and label; the label comes last, NULL is a level of its own."""
    names = ["key_set", "level_1", "level_2", "_label", "_n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            levels = [column.dictionary_encode("encode") for column in batch.columns[:-1]]
            codes = [np.asarray(column.indices).astype(np.int64) for column in levels]
            label = batch.column(batch.num_columns - 1).to_numpy()
            kinds = int(label.max()) + 1
            for name, places in key_sets:
                first, second = places[0], places[1] if len(places) > 1 else None
                width = 1 if second is None else len(levels[second].dictionary)
                code = codes[first] * width + (0 if second is None else codes[second])
                found, rows = np.unique(code * kinds + label, return_counts=True)
                both = found // kinds
                yield pa.RecordBatch.from_arrays([
                    pa.array([name] * len(found), pa.string()),
                    levels[first].dictionary.take(pa.array(both // width)),
                    pa.nulls(len(found), pa.string()) if second is None else levels[second].dictionary.take(pa.array(both % width)),
                    pa.array((found % kinds).astype(np.int32)),
                    pa.array(rows.astype(np.int64)),
                ], names)

    return count


def fit_target_encodings(
    fit_rows: DataFrame,
    key_sets: Sequence[tuple[str, KeySet, float]],
    target: str = presets.TARGET,
    labels: Sequence[str] = presets.LABELS,
) -> DataFrame:
    """Smoothed class shares per key set and level combination present in ``fit_rows``.

    te_c = (class-c rows + m prior_c) / (rows + m), prior_c the class share of
    all fit rows.  NULL is a level of its own.  Output: key_set, level_1,
    level_2 (NULL for single columns), rows, te_<label>...
    """
    # Every batch is counted by itself, so what is shuffled follows the number of levels and not that of rows.
    columns = list(dict.fromkeys(c for _, cols, _ in key_sets for c in cols))
    label = F.coalesce(ordered_code(target, labels), F.lit(len(labels))).cast("int")
    counted = fit_rows.select(*[_level(c).alias(f"_c{n}") for n, c in enumerate(columns)], label.alias("_label")).mapInArrow(
        _count_levels([(name, [columns.index(c) for c in cols]) for name, cols, _ in key_sets]),
        "key_set string, level_1 string, level_2 string, _label int, _n long")
    of_label = [F.sum(F.when(F.col("_label") == i, F.col("_n")).otherwise(0)).alias(f"_n{i}") for i in range(len(labels))]
    counts = counted.groupBy("key_set", "level_1", "level_2").agg(F.sum("_n").alias("rows"), *of_label)
    # Every key set partitions all fit rows, so the priors are the same for all: one row, attached to every level.
    priors = fit_rows.agg(*[
        F.try_divide(F.count_if(F.col(target) == lab), F.count(F.lit(1))).alias(f"_p{i}") for i, lab in enumerate(labels)])
    smoothing = F.create_map(*[x for n, _, m in key_sets for x in (F.lit(n), F.lit(float(m)))])
    m = smoothing[F.col("key_set")]
    cols = [((F.col(f"_n{i}") + m * F.col(f"_p{i}")) / (F.col("rows") + m)).alias(f"te_{lab}")
            for i, lab in enumerate(labels)]
    counts = counts.crossJoin(F.broadcast(priors))
    return counts.select("key_set", "level_1", "level_2", "rows", *cols)


def single_key_sets(columns: Sequence[str] = presets.CATEGORICALS, m: float = presets.SINGLE_SMOOTHING):
    return [(c, (c,), m) for c in columns]


def pair_key_sets(pairs: Sequence[tuple[str, str]] = presets.ENCODING_PAIRS, m: float = presets.PAIR_SMOOTHING):
    return [(key_set_name(p), tuple(p), m) for p in pairs]


def target_encoding(fit_rows: DataFrame, columns: Sequence[str] = presets.CATEGORICALS,
                    m: float = presets.SINGLE_SMOOTHING, target: str = presets.TARGET,
                    labels: Sequence[str] = presets.LABELS) -> DataFrame:
    """Per (column, level): rows and smoothed class shares."""
    t = fit_target_encodings(fit_rows, single_key_sets(columns, m), target, labels)
    return t.select(F.col("key_set").alias("column"), F.col("level_1").alias("level"), "rows",
                    *[f"te_{lab}" for lab in labels])


def pair_target_encoding(fit_rows: DataFrame, pairs: Sequence[tuple[str, str]] = presets.ENCODING_PAIRS,
                         m: float = presets.PAIR_SMOOTHING, target: str = presets.TARGET,
                         labels: Sequence[str] = presets.LABELS) -> DataFrame:
    """Per (pair, level_1, level_2): rows and smoothed class shares."""
    t = fit_target_encodings(fit_rows, pair_key_sets(pairs, m), target, labels)
    return t.withColumnRenamed("key_set", "pair")


def encoding_tables(fit_rows: DataFrame, columns: Sequence[str] = presets.CATEGORICALS,
                    pairs: Sequence[tuple[str, str]] = presets.ENCODING_PAIRS,
                    target: str = presets.TARGET, labels: Sequence[str] = presets.LABELS) -> DataFrame:
    """All single-column and pair encodings in one aggregation."""
    return fit_target_encodings(fit_rows, single_key_sets(columns) + pair_key_sets(pairs), target, labels)


def apply_target_encodings(
    rows: DataFrame,
    tables: DataFrame,
    key_sets: Sequence[KeySet],
    labels: Sequence[str] = presets.LABELS,
    keep: Sequence[str] | None = None,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Attach ``<key set>_te_<label>`` columns to ``rows``.

    A level absent from the fitted table, or a NULL level, gives NULL: the
    joins are equality joins, so NULL keys never match.  The fitted table is
    counted once; when small, every key set's slice is a broadcast hash join,
    so ``rows`` are never shuffled, otherwise each is a shuffle join.
    """
    tables, small = measure(tables, max_rows)
    out = rows
    for cols in key_sets:
        name = key_set_name(cols)
        lookup = tables.where(F.col("key_set") == name).select(
            F.col("level_1").alias(f"_k1_{name}"),
            *([F.col("level_2").alias(f"_k2_{name}")] if len(cols) > 1 else []),
            *[F.col(f"te_{lab}").alias(f"{name}_te_{lab}") for lab in labels],
        )
        keyed = out.withColumn(f"_k1_{name}", F.col(cols[0]).cast("string"))
        on = [f"_k1_{name}"]
        if len(cols) > 1:
            keyed = keyed.withColumn(f"_k2_{name}", F.col(cols[1]).cast("string"))
            on.append(f"_k2_{name}")
        out = keyed.join(F.broadcast(lookup) if small else lookup, on, "left").drop(*on)
    if keep is not None:
        out = out.select(*keep, *[f"{key_set_name(c)}_te_{lab}" for c in key_sets for lab in labels])
    return out


def look_up_encodings(rows: DataFrame, tables: DataFrame, key_sets: Sequence[KeySet],
                      labels: Sequence[str] = presets.LABELS) -> DataFrame:
    """What ``apply_target_encodings`` returns, for fitted ``tables`` small enough to be shipped to every task.

    Each batch of rows looks up all key sets at once, where a chain of joins is planned anew for every key set.
    """
    fitted = {}
    table = tables.toArrow()
    for cols in key_sets:
        part = table.filter(pc.equal(table["key_set"], key_set_name(cols)))
        for n in range(len(cols)):
            part = part.filter(pc.is_valid(part[f"level_{n + 1}"]))
        levels = [pc.unique(part[f"level_{n + 1}"]) for n in range(len(cols))]
        codes = _level_codes([part[f"level_{n + 1}"] for n in range(len(cols))], levels)
        order = np.argsort(codes)
        fitted[cols] = levels, codes[order], [part[f"te_{lab}"].to_numpy()[order] for lab in labels]
    shared = rows.sparkSession.sparkContext.broadcast(fitted)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays, names = list(batch.columns), list(batch.schema.names)
            for cols, (levels, known, values) in shared.value.items():
                codes = _level_codes([batch.column(c).cast(pa.string()) for c in cols], levels)
                places = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
                unseen = known[places] != codes if len(known) else np.ones(len(codes), dtype=bool)
                for lab, v in zip(labels, values):
                    found = v[places] if len(v) else np.zeros(len(codes))
                    arrays.append(pa.array(found, mask=unseen))
                    names.append(f"{key_set_name(cols)}_te_{lab}")
            yield pa.RecordBatch.from_arrays(arrays, names)

    added = [StructField(f"{key_set_name(c)}_te_{lab}", DoubleType()) for c in key_sets for lab in labels]
    return rows.mapInArrow(encode, StructType([*rows.schema.fields, *added]))


def _level_codes(columns: Sequence[pa.Array], levels: Sequence[pa.Array]) -> np.ndarray:
    """One number per row for its combination of levels, -1 where a level is NULL or not in ``levels``."""
    codes = np.zeros(len(columns[0]), dtype=np.int64)
    missing = np.zeros(len(codes), dtype=bool)
    for column, known in zip(columns, levels):
        place = np.asarray(pc.fill_null(pc.index_in(column, value_set=known), -1))
        missing |= place < 0
        codes = codes * max(len(known), 1) + place
    return np.where(missing, -1, codes)


def group_context_stats(
    fit_rows: DataFrame,
    key_sets: Sequence[KeySet] = presets.CONTEXT_KEYS,
    measures: Sequence[str] = presets.CONTEXT_MEASURES,
    sep: str = "__",
) -> DataFrame:
    """Mean and sample deviation per (key_set, level combination, feature), NULL keys left out."""
    entries = []
    for cols in key_sets:
        for m in measures:
            entries.append(F.struct(
                F.lit(key_set_name(cols, sep)).alias("key_set"),
                _level(cols[0]).alias("level_1"),
                (_level(cols[1]) if len(cols) > 1 else F.lit("")).alias("level_2"),
                F.lit(m).alias("feature"),
                F.col(m).cast("double").alias("x"),
            ))
    long = fit_rows.select(F.inline(F.array(*entries)))
    return (
        long.where(F.col("level_1").isNotNull() & F.col("level_2").isNotNull())
        .groupBy("key_set", "level_1", "level_2", "feature")
        .agg(F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"))
    )


def group_context_features(
    rows: DataFrame,
    stats: DataFrame,
    key_sets: Sequence[KeySet] = presets.CONTEXT_KEYS,
    measures: Sequence[str] = presets.CONTEXT_MEASURES,
    id_col: str = presets.ID,
    sep: str = "__",
) -> DataFrame:
    """One row per (row, key set, measure): id, key_set, feature, mean, std, delta, z, ratio.

    Single-column key sets use an empty second level on both sides so the
    equality join matches them; a real NULL level never matches.
    """
    entries = []
    for cols in key_sets:
        for m in measures:
            entries.append(F.struct(
                F.lit(key_set_name(cols, sep)).alias("key_set"),
                _level(cols[0]).alias("level_1"),
                (_level(cols[1]) if len(cols) > 1 else F.lit("")).alias("level_2"),
                F.lit(m).alias("feature"),
                F.col(m).cast("double").alias("x"),
            ))
    long = rows.select(F.col(id_col), F.inline(F.array(*entries)))
    joined = lookup_join(long, stats, ["key_set", "level_1", "level_2", "feature"], "left")
    x, mu, sd = F.col("x"), F.col("mean"), F.col("std")
    return joined.select(
        id_col, "key_set", "feature", "mean", "std",
        (x - mu).alias("delta"),
        F.try_divide(x - mu, F.coalesce(sd, F.lit(0.0)) + 1).alias("z"),
        F.try_divide(x, mu + 1).alias("ratio"),
    )


def frequency_table(
    fit_rows: DataFrame,
    columns: Sequence[str] = presets.CATEGORICALS,
    pairs: Sequence[tuple[str, str]] = presets.COUNT_PAIRS,
    sep: str = "__",
) -> DataFrame:
    """Per (key_set, level_1, level_2): count, ln(1 + count) and count / fit rows; NULL is a level."""
    key_sets = [(c, (c,)) for c in columns] + [(key_set_name(p, sep), tuple(p)) for p in pairs]
    counts = _expand(fit_rows, key_sets, []).groupBy("key_set", "level_1", "level_2").agg(
        F.count(F.lit(1)).alias("count"))
    total = fit_rows.agg(F.count(F.lit(1)).alias("_total"))  # one row; every key set covers all fit rows
    return counts.crossJoin(F.broadcast(total)).select(
        "key_set", "level_1", "level_2", "count",
        F.log1p(F.col("count")).alias("count_log"),
        (F.col("count") / F.col("_total")).alias("freq"),
    )


FREQUENCY_ENCODING_SQL = f"""
-- Level and level-pair counts over the training part, NULL a level.
WITH tr AS (SELECT * FROM field_train WHERE {bucket_sql('id')} >= 2000),
long AS (
  SELECT 'Soil_Type' AS key_set, Soil_Type AS level_1, NULL::VARCHAR AS level_2 FROM tr
  UNION ALL SELECT 'Crop_Type', Crop_Type, NULL FROM tr
  UNION ALL SELECT 'Crop_Growth_Stage', Crop_Growth_Stage, NULL FROM tr
  UNION ALL SELECT 'Season', Season, NULL FROM tr
  UNION ALL SELECT 'Irrigation_Type', Irrigation_Type, NULL FROM tr
  UNION ALL SELECT 'Water_Source', Water_Source, NULL FROM tr
  UNION ALL SELECT 'Mulching_Used', Mulching_Used, NULL FROM tr
  UNION ALL SELECT 'Region', Region, NULL FROM tr
  UNION ALL SELECT 'Crop_Type__Crop_Growth_Stage', Crop_Type, Crop_Growth_Stage FROM tr
  UNION ALL SELECT 'Crop_Type__Season', Crop_Type, Season FROM tr
  UNION ALL SELECT 'Soil_Type__Region', Soil_Type, Region FROM tr
  UNION ALL SELECT 'Irrigation_Type__Water_Source', Irrigation_Type, Water_Source FROM tr
  UNION ALL SELECT 'Mulching_Used__Crop_Type', Mulching_Used, Crop_Type FROM tr
)
SELECT key_set, level_1, level_2, count(*)::BIGINT AS count, ln(1 + count(*)) AS count_log,
       count(*)::DOUBLE / (SELECT count(*) FROM tr) AS freq
FROM long GROUP BY key_set, level_1, level_2
"""
