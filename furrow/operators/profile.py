"""Data profiling and contract checks of a dataset bundle (train, test, sample submission).

Each profile is one aggregation per table; per-column statistics of all
columns share one scan and are turned into long form afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from furrow import presets
from furrow.operators.ordered import exact_median


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def infer_roles(train: DataFrame, test: DataFrame, sample: DataFrame) -> dict:
    """Id, target and per-column roles inferred from the three schemas.

    Id: the sample's first column if train and test both have it, else ``id``
    if both have it.  Target: the sample's second column if only train has
    it, else the single train-only column.  Other columns are numeric when
    their stored type is numeric, else categorical.
    """
    tr, te, sa = train.columns, test.columns, sample.columns
    id_col = None
    if sa and sa[0] in tr and sa[0] in te:
        id_col = sa[0]
    elif "id" in tr and "id" in te:
        id_col = "id"
    train_only = [c for c in tr if c not in te]
    target = None
    if len(sa) > 1 and sa[1] in tr and sa[1] not in te:
        target = sa[1]
    elif len(train_only) == 1:
        target = train_only[0]
    types = {f.name: f.dataType for f in test.schema.fields}
    types.update({f.name: f.dataType for f in train.schema.fields})
    roles = {}
    for name in list(dict.fromkeys(tr + te + sa)):
        if name == id_col:
            roles[name] = "id"
        elif name == target:
            roles[name] = "target"
        elif name in types:
            roles[name] = "numeric" if isinstance(types[name], NumericType) else "categorical"
        else:
            roles[name] = "categorical"
    return {"id": id_col, "target": target, "roles": roles}


def profile_shape_roles(spark: SparkSession, train: DataFrame, test: DataFrame, sample: DataFrame) -> DataFrame:
    """One row per column name of any table: column, role, in_train, in_test, in_sample."""
    info = infer_roles(train, test, sample)
    rows = [
        (name, role, name in train.columns, name in test.columns, name in sample.columns)
        for name, role in info["roles"].items()
    ]
    return spark.createDataFrame(
        rows, "column string, role string, in_train boolean, in_test boolean, in_sample boolean")


def duplicate_rows(df: DataFrame, name: str) -> DataFrame:
    """table, rows and rows equal in every column to another row (every copy counted; NULL equals NULL)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.lit(name).alias("table"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("duplicate_rows"),
    )


def profile_duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union_all([duplicate_rows(df, name) for name, df in tables.items()])


def key_uniqueness(df: DataFrame, name: str, id_col: str = presets.ID) -> DataFrame:
    """table, rows, distinct ids (a NULL id counts as one value) and whether ids identify rows."""
    per_id = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"))
    return per_id.agg(
        F.lit(name).alias("table"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
    ).withColumn("unique", F.col("rows") == F.col("distinct_ids"))


def profile_key_uniqueness(tables: Mapping[str, DataFrame], id_col: str = presets.ID) -> DataFrame:
    return _union_all([key_uniqueness(df, name, id_col) for name, df in tables.items()])


def null_counts(df: DataFrame, name: str) -> DataFrame:
    """table, column, nulls for every column with at least one NULL (NaN and blanks are not NULL)."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls")) for c in df.columns
    ])))
    return long.where(F.col("nulls") > 0).select(F.lit(name).alias("table"), "column", "nulls")


def profile_null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union_all([null_counts(df, name) for name, df in tables.items()])


def id_multiset_difference(a: DataFrame, b: DataFrame, id_col: str = presets.ID) -> DataFrame:
    """One row: a_only and b_only, the sizes of the two multiset differences of ids."""
    ca = a.groupBy(id_col).agg(F.count(F.lit(1)).alias("_a"))
    cb = b.groupBy(id_col).agg(F.count(F.lit(1)).alias("_b"))
    j = ca.join(cb, ca[id_col].eqNullSafe(cb[id_col]), "full_outer")
    na, nb = F.coalesce(F.col("_a"), F.lit(0)), F.coalesce(F.col("_b"), F.lit(0))
    return j.agg(
        F.coalesce(F.sum(F.greatest(na - nb, F.lit(0))), F.lit(0)).cast("long").alias("a_only"),
        F.coalesce(F.sum(F.greatest(nb - na, F.lit(0))), F.lit(0)).cast("long").alias("b_only"),
    )


def id_alignment(pairs: Mapping[str, tuple[DataFrame, DataFrame]], id_col: str = presets.ID) -> DataFrame:
    """Per bundle (sample, test): sample_only, test_only and aligned."""
    frames = []
    for bundle, (sample, test) in pairs.items():
        d = id_multiset_difference(sample, test, id_col)
        frames.append(d.select(
            F.lit(bundle).alias("bundle"), F.col("a_only").alias("sample_only"), F.col("b_only").alias("test_only"),
            ((F.col("a_only") == 0) & (F.col("b_only") == 0)).alias("aligned"),
        ))
    return _union_all(frames)


def class_distribution(df: DataFrame, target: str = presets.TARGET) -> DataFrame:
    """label (NULL its own group), rows and share of all rows."""
    counts = df.groupBy(F.col(target).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "label", "rows", (F.col("rows") / F.col("_total")).alias("share"))


def regression_target(df: DataFrame, target: str, threshold: int = 20) -> DataFrame:
    """One-row summary of a numeric target and whether it looks like regression (> threshold distinct values)."""
    numeric = isinstance(df.schema[target].dataType, NumericType)
    x = F.col(target).cast("double")
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(x).alias("non_null"),
        F.avg(x).alias("mean"),
        F.lit(exact_median(df, target)).cast("double").alias("median"),
        F.stddev_samp(x).alias("stddev"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )
    distinct = df.where(x.isNotNull()).select(x.alias("_v")).distinct().agg(
        F.count(F.lit(1)).alias("distinct_values"))
    return stats.crossJoin(distinct).select(
        F.lit(target).alias("target"), "rows", "non_null", "distinct_values",
        (F.lit(numeric) & (F.col("distinct_values") > threshold)).alias("regression_like"),
        "mean", "median", "stddev", "min", "max",
    )


def _levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in columns
    ]))).where(F.col("level").isNotNull())


def category_overlap(train: DataFrame, test: DataFrame, columns: Sequence[str] = presets.CATEGORICALS) -> DataFrame:
    """Non-NULL levels found in only one of the tables: column, level, side."""
    tagged = _levels(train, columns).withColumn("_tr", F.lit(True)).withColumn("_te", F.lit(False)).unionByName(
        _levels(test, columns).withColumn("_tr", F.lit(False)).withColumn("_te", F.lit(True)))
    seen = tagged.groupBy("column", "level").agg(F.bool_or("_tr").alias("_tr"), F.bool_or("_te").alias("_te"))
    return seen.where(F.col("_tr") != F.col("_te")).select(
        "column", "level", F.when(F.col("_tr"), F.lit("train_only")).otherwise(F.lit("test_only")).alias("side"))


def numeric_summary(df: DataFrame, columns: Sequence[str] = presets.MEASURES) -> DataFrame:
    """feature, mean, stddev (sample), min and max over non-NULL values, all columns in one scan."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("stddev"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in columns
    ])))


def numeric_quantiles(df: DataFrame, columns: Sequence[str] = presets.MEASURES,
                      qs: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10_000) -> DataFrame:
    """feature, q, value (approximate, rank error at most n / accuracy) and exact non-NULL count n."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.percentile_approx(x, list(qs), accuracy).alias(f"{c}__q"), F.count(x).alias(f"{c}__n")]
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(float(q)).alias("q"), F.col(f"{c}__q")[i].alias("value"),
                 F.col(f"{c}__n").alias("n"))
        for c in columns for i, q in enumerate(qs)
    ])))


def level_cardinality(tables: Mapping[str, DataFrame], columns: Sequence[str] = presets.CATEGORICALS,
                      rsd: float = 0.01) -> DataFrame:
    """table, column, approximate distinct non-NULL values (HyperLogLog++, relative error about ``rsd``)."""
    frames = []
    for name, df in tables.items():
        present = [c for c in columns if c in df.columns]
        wide = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(c) for c in present])
        frames.append(wide.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table"), F.lit(c).alias("column"), F.col(c).cast("long").alias("distinct_estimate"))
            for c in present
        ]))))
    return _union_all(frames)


def dataset_contract(
    bundle: str,
    train: DataFrame,
    test: DataFrame,
    sample: DataFrame,
    task_type: str,
    target: str,
    direction: str,
    fraction: float,
    id_col: str = presets.ID,
) -> DataFrame:
    """One row per rule: bundle, rule, violations and passed (violations = 0)."""
    static = [
        ("task_type_valid", int(task_type not in ("classification", "regression"))),
        ("direction_valid", int(direction not in ("maximize", "minimize"))),
        ("fraction_valid", int(not (0 < fraction < 1))),
        ("id_in_train", int(id_col not in train.columns)),
        ("id_in_test", int(id_col not in test.columns)),
        ("target_in_train", int(target not in train.columns)),
        ("target_not_in_test", int(target in test.columns)),
        ("sample_two_columns", int(len(sample.columns) != 2)),
        ("sample_id_first", int(not sample.columns or sample.columns[0] != id_col)),
    ]
    spark = train.sparkSession
    rules = spark.createDataFrame([(bundle, r, v) for r, v in static], "bundle string, rule string, violations long")
    if id_col in sample.columns and id_col in test.columns:
        diff = id_multiset_difference(sample.select(id_col), test.select(id_col), id_col)
        ids = diff.select(F.lit(bundle).alias("bundle"), F.lit("sample_ids_match_test").alias("rule"),
                          (F.col("a_only") + F.col("b_only")).alias("violations"))
    else:
        ids = spark.createDataFrame([(bundle, "sample_ids_match_test", 1)], "bundle string, rule string, violations long")
    return rules.unionByName(ids).withColumn("passed", F.col("violations") == 0)


CLASS_DISTRIBUTION_SQL = """
-- Rows and share of each label value, NULL its own group.
SELECT Irrigation_Need AS label, count(*)::BIGINT AS rows,
       count(*)::DOUBLE / (SELECT count(*) FROM field_train) AS share
FROM field_train GROUP BY Irrigation_Need
"""

NUMERIC_SUMMARY_SQL = """
-- Mean, sample deviation, minimum and maximum of every measure.
SELECT feature, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
FROM (UNPIVOT field_train ON Soil_pH, Soil_Moisture, Organic_Carbon, Electrical_Conductivity, Temperature_C,
      Humidity, Rainfall_mm, Sunlight_Hours, Wind_Speed_kmh, Field_Area_hectare, Previous_Irrigation_mm
      INTO NAME feature VALUE x)
GROUP BY feature
"""

CATEGORY_OVERLAP_SQL = """
-- Non-NULL text levels present in only one of the labelled and test tables.
WITH tr AS (
  SELECT DISTINCT "column", level FROM (UNPIVOT field_train ON Soil_Type, Crop_Type, Crop_Growth_Stage, Season,
      Irrigation_Type, Water_Source, Mulching_Used, Region INTO NAME "column" VALUE level)
), te AS (
  SELECT DISTINCT "column", level FROM (UNPIVOT field_test ON Soil_Type, Crop_Type, Crop_Growth_Stage, Season,
      Irrigation_Type, Water_Source, Mulching_Used, Region INTO NAME "column" VALUE level)
)
SELECT "column", level, 'train_only' AS side FROM (SELECT * FROM tr EXCEPT SELECT * FROM te)
UNION ALL
SELECT "column", level, 'test_only' AS side FROM (SELECT * FROM te EXCEPT SELECT * FROM tr)
"""

DUPLICATE_ROWS_SQL = """
-- Rows with an identical twin, every copy counted, per table.
SELECT 'field_train' AS "table", (SELECT count(*) FROM field_train)::BIGINT AS rows,
       coalesce((SELECT sum(n) FROM (SELECT *, count(*) AS n FROM field_train GROUP BY ALL HAVING count(*) > 1)), 0)::BIGINT
UNION ALL
SELECT 'field_test', (SELECT count(*) FROM field_test)::BIGINT,
       coalesce((SELECT sum(n) FROM (SELECT *, count(*) AS n FROM field_test GROUP BY ALL HAVING count(*) > 1)), 0)::BIGINT
UNION ALL
SELECT 'pit_laps', (SELECT count(*) FROM pit_laps)::BIGINT,
       coalesce((SELECT sum(n) FROM (SELECT *, count(*) AS n FROM pit_laps GROUP BY ALL HAVING count(*) > 1)), 0)::BIGINT
UNION ALL
SELECT 'pit_laps_test', (SELECT count(*) FROM pit_laps_test)::BIGINT,
       coalesce((SELECT sum(n) FROM (SELECT *, count(*) AS n FROM pit_laps_test GROUP BY ALL HAVING count(*) > 1)), 0)::BIGINT
"""
