"""Row-level features: fixed flags, linear scores, digits, rounding flags, interactions, ordinal codes.

Every feature is a built-in column expression, so a whole feature set is one
projection.
Division by zero and logs of values at or below -1 give NULL.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, StructField, StructType

from furrow import presets

DECIMAL = "decimal(24,6)"


def threshold_flag_columns(flags=presets.THRESHOLD_FLAGS) -> list[Column]:
    out = []
    for name, col, op, t in flags:
        c = F.col(col)
        cond = c < t if op == "<" else c > t
        out.append(cond.cast("tinyint").alias(name))
    return out


def threshold_flags(df: DataFrame, id_col: str = presets.ID) -> DataFrame:
    """id and four strict threshold indicators (NULL input, NULL flag)."""
    return df.select(id_col, *threshold_flag_columns())


def linear_score_columns(
    coefficients=presets.LOGIT_COEFFICIENTS,
    stage_col: str = "Crop_Growth_Stage",
    mulch_col: str = "Mulching_Used",
) -> list[Column]:
    flags = {name: c for name, c in zip([f[0] for f in presets.THRESHOLD_FLAGS], threshold_flag_columns())}
    terms = {"intercept": F.lit(1.0)}
    for name in ("soil_lt_25", "temp_gt_30", "rain_lt_300", "wind_gt_10"):
        terms[name] = flags[name].cast("double")
    for stage in ("Flowering", "Harvest", "Sowing", "Vegetative"):
        terms[f"stage_{stage}"] = (F.col(stage_col) == stage).cast("double")
    for v in ("No", "Yes"):
        terms[f"mulch_{v}"] = (F.col(mulch_col) == v).cast("double")
    out = []
    for cls, coefs in coefficients.items():
        expr = None
        for term, w in zip(presets.LOGIT_TERMS, coefs):
            part = F.lit(float(w)) * terms[term]
            expr = part if expr is None else expr + part
        out.append(expr.alias(f"logit_{cls}"))
    return out


def linear_class_scores(df: DataFrame, id_col: str = presets.ID) -> DataFrame:
    """id and one fixed-coefficient linear score per class; any NULL input makes all scores NULL."""
    return df.select(id_col, *linear_score_columns())


def _dec(col: str) -> Column:
    return F.col(col).try_cast(DECIMAL)


def rounding_flag_columns(measures: Sequence[str] = presets.ROUNDING_MEASURES) -> list[Column]:
    out = []
    for m in measures:
        x = _dec(m)
        out += [
            (x == F.floor(x)).cast("tinyint").alias(f"{m}_is_int"),
            (F.pmod(x * 100, F.lit(10)) == 0).cast("tinyint").alias(f"{m}_d1_zero"),
            (F.pmod(x * 10, F.lit(10)) == 0).cast("tinyint").alias(f"{m}_d0_zero"),
        ]
    return out


def rounding_flags(df: DataFrame, id_col: str = presets.ID) -> DataFrame:
    """id and whole-number / trailing-zero flags of five measures, on the value rounded to 6 decimals."""
    return df.select(id_col, *rounding_flag_columns())


def digit_name(col: str, p: int) -> str:
    return f"{col}_d{p}" if p >= 0 else f"{col}_dm{-p}"


def millionth_columns(measures: Sequence[str], positions: Sequence[int]) -> list[Column]:
    """What is left of each measure after taking out the places above the highest of ``positions``, in millionths.

    That is a whole number which fits a long.  Decimals cost far more than doubles, so they are left to the values that
    doubles could round the wrong way: large ones, and those about halfway between two millionths.
    """
    top = max(positions, default=0) + 1
    out = []
    for m in measures:
        value = F.col(m).try_cast("double")
        nearest = F.rint(value * 1e6)
        clear = (F.abs(value) < 1e6) & (F.abs(value * 1e6 - nearest) < 0.499)
        exact = (F.pmod(_dec(m), F.lit(10 ** top)).cast("double") * 1e6 + 0.5).cast("long")
        out.append(F.when(clear, F.pmod(nearest.cast("long"), F.lit(10 ** (top + 6)))).otherwise(exact))
    return out


def digit_columns(measures: Sequence[str] = presets.DIGIT_MEASURES,
                  positions: Sequence[int] = presets.DIGIT_POSITIONS) -> list[Column]:
    """Decimal digit floor(x / 10^p) mod 10 (floored modulo) of each measure, on the 6-decimal value."""
    out = []
    for m, millionths in zip(measures, millionth_columns(measures, positions)):
        for p in positions:
            digit = F.pmod(F.floor(millionths / 10 ** (p + 6)), F.lit(10))
            out.append(digit.cast("tinyint").alias(digit_name(m, p)))
    return out


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num, den)


def interaction_columns() -> list[Column]:
    T, S, W, H = F.col("Temperature_C"), F.col("Sunlight_Hours"), F.col("Wind_Speed_kmh"), F.col("Humidity")
    R, P, M, A = F.col("Rainfall_mm"), F.col("Previous_Irrigation_mm"), F.col("Soil_Moisture"), F.col("Field_Area_hectare")
    C, E, pH = F.col("Organic_Carbon"), F.col("Electrical_Conductivity"), F.col("Soil_pH")
    return [
        (T * S).alias("ET_proxy"),
        (R + P).alias("Water_supply"),
        (R + P - T * S).alias("Water_budget"),
        _ratio(F.lit(1.0), M + 1).alias("Inv_moisture"),
        _ratio(T, M + 1).alias("Temp_per_moisture"),
        _ratio(W, M + 1).alias("Wind_per_moisture"),
        _ratio(F.lit(1.0), R + 1).alias("Inv_rainfall"),
        _ratio(T * W, M + 1).alias("Heat_wind_per_moisture"),
        _ratio(T * W * S, M * H + 1).alias("Drought_stress"),
        _ratio(M, (T + 1) * (W + 1)).alias("Moisture_comfort"),
        _ratio(M, R + 1).alias("Moisture_rain_ratio"),
        _ratio(T, H + 1).alias("Temp_humid_ratio"),
        _ratio(H, T + 1).alias("Humid_temp_ratio"),
        (T - M).alias("Temp_moisture_diff"),
        _ratio(T * S, R + 1).alias("Heat_light_per_rain"),
        _ratio(W * T, H + 1).alias("Dry_wind_index"),
        _ratio(M, H + 1).alias("Moisture_humid_ratio"),
        _ratio(M, P + 1).alias("Moisture_previrr_ratio"),
        (M * C).alias("Moisture_carbon"),
        (T * R).alias("Temp_rain"),
        (H * M).alias("Humid_moisture"),
        F.log1p(R).alias("Log_rain"),
        F.log1p(M).alias("Log_moisture"),
        _ratio(R, A + 0.01).alias("Rain_per_area"),
        _ratio(P, A + 0.01).alias("Previrr_per_area"),
        (T * W).alias("Temp_wind"),
        (pH * C).alias("pH_carbon"),
        (E * C).alias("EC_carbon"),
    ]


def interaction_features(df: DataFrame, id_col: str = presets.ID) -> DataFrame:
    """id and 28 fixed products, sums, ratios and logs of the measures."""
    return df.select(id_col, *interaction_columns())


def ordered_code(col: str | Column, levels: Sequence[str]) -> Column:
    """0-based position of the value in ``levels``; any other text or NULL gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    mapping = F.create_map(*[x for i, lev in enumerate(levels) for x in (F.lit(lev), F.lit(i).cast("long"))])
    return F.when(c.isNotNull(), F.try_element_at(mapping, c))


def label_of(index: Column, labels: Sequence[str]) -> Column:
    """Inverse of ``ordered_code``: the label at a 0-based index, NULL for NULL."""
    arr = F.array(*[F.lit(lab) for lab in labels])
    return F.when(index.isNotNull(), F.try_element_at(arr, (index + 1).cast("int")))


def ordinal_encode(df: DataFrame, id_col: str = presets.ID, stage_col: str = "Crop_Growth_Stage",
                   target: str = presets.TARGET) -> DataFrame:
    """id, stage_code, label_index and label_back (exact matches only)."""
    label_index = ordered_code(target, presets.LABELS)
    return df.select(
        id_col,
        ordered_code(stage_col, presets.GROWTH_STAGES).alias("stage_code"),
        label_index.alias("label_index"),
        label_of(label_index, presets.LABELS).alias("label_back"),
    )


DOMAIN_V1_NAMES = ("stage_code", "heat_sun_wind_per_humidity", "moisture_per_temp", "water_per_sun")


def domain_v1_columns() -> list[Column]:
    """The baseline's light feature set: stage code and three ratios."""
    T, S, W, H = F.col("Temperature_C"), F.col("Sunlight_Hours"), F.col("Wind_Speed_kmh"), F.col("Humidity")
    R, P, M = F.col("Rainfall_mm"), F.col("Previous_Irrigation_mm"), F.col("Soil_Moisture")
    return [
        ordered_code("Crop_Growth_Stage", presets.GROWTH_STAGES).cast("double").alias("stage_code"),
        _ratio(T * S * W, H + 1).alias("heat_sun_wind_per_humidity"),
        _ratio(M, T + 1).alias("moisture_per_temp"),
        _ratio(R + P, S + 1).alias("water_per_sun"),
    ]


THRESHOLD_FLAGS_SQL = """
-- Four strict threshold indicators per labelled row.
SELECT id, (Soil_Moisture < 25)::TINYINT AS soil_lt_25, (Temperature_C > 30)::TINYINT AS temp_gt_30,
       (Rainfall_mm < 300)::TINYINT AS rain_lt_300, (Wind_Speed_kmh > 10)::TINYINT AS wind_gt_10
FROM field_train
"""

ORDINAL_ENCODE_SQL = """
-- Ordered codes of growth stage and label, and the label decoded back.
SELECT id,
       CASE Crop_Growth_Stage WHEN 'Sowing' THEN 0 WHEN 'Vegetative' THEN 1 WHEN 'Flowering' THEN 2
                              WHEN 'Harvest' THEN 3 END::BIGINT AS stage_code,
       CASE Irrigation_Need WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 END::BIGINT AS label_index,
       CASE Irrigation_Need WHEN 'Low' THEN 'Low' WHEN 'Medium' THEN 'Medium' WHEN 'High' THEN 'High' END AS label_back
FROM field_train
"""

LINEAR_CLASS_SCORES_SQL = """
-- Fixed-coefficient linear score per class.
WITH t AS (
  SELECT id, (Soil_Moisture < 25)::DOUBLE AS f1, (Temperature_C > 30)::DOUBLE AS f2,
         (Rainfall_mm < 300)::DOUBLE AS f3, (Wind_Speed_kmh > 10)::DOUBLE AS f4,
         (Crop_Growth_Stage = 'Flowering')::DOUBLE AS s1, (Crop_Growth_Stage = 'Harvest')::DOUBLE AS s2,
         (Crop_Growth_Stage = 'Sowing')::DOUBLE AS s3, (Crop_Growth_Stage = 'Vegetative')::DOUBLE AS s4,
         (Mulching_Used = 'No')::DOUBLE AS m1, (Mulching_Used = 'Yes')::DOUBLE AS m2
  FROM field_train)
SELECT id,
  16.3173 - 11.0237 * f1 - 5.8559 * f2 - 10.85 * f3 - 5.8284 * f4 - 5.4155 * s1 + 5.5073 * s2 + 5.2299 * s3
    - 5.4617 * s4 - 3.0014 * m1 + 2.8613 * m2 AS logit_Low,
  4.6524 + 0.329 * f1 - 0.0204 * f2 + 0.1542 * f3 + 0.0841 * f4 + 0.3586 * s1 - 0.1348 * s2 - 0.3547 * s3
    + 0.3334 * s4 + 0.1883 * m1 + 0.0142 * m2 AS logit_Med,
  -20.9697 + 10.6947 * f1 + 5.8763 * f2 + 10.6958 * f3 + 5.7444 * f4 + 5.0569 * s1 - 5.3725 * s2 - 4.8752 * s3
    + 5.1283 * s4 + 2.8131 * m1 - 2.8755 * m2 AS logit_High
FROM t
"""


def digit_features(df: DataFrame, id_col: str = presets.ID, measures: Sequence[str] = presets.DIGIT_MEASURES,
                   positions: Sequence[int] = presets.DIGIT_POSITIONS) -> DataFrame:
    """id and the decimal digits of every measure at positions 10^-4 .. 10^3.

    The values are those of ``digit_columns``.  Dozens of them in one projection make code too long for the JVM to
    compile, so the digits are taken from whole batches of each measure's millionths.
    """
    names = [id_col, *[digit_name(m, p) for m in measures for p in positions]]

    def digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [batch.column(0)]
            for column in batch.columns[1:]:
                missing = np.asarray(column.is_null()) if column.null_count else None
                millionths = column.fill_null(0).to_numpy()
                arrays += [pa.array((millionths // 10 ** (p + 6) % 10).astype(np.int8), mask=missing) for p in positions]
            yield pa.RecordBatch.from_arrays(arrays, names)

    left = [c.alias(m) for m, c in zip(measures, millionth_columns(measures, positions))]
    schema = StructType([df.schema[id_col], *[StructField(n, ByteType()) for n in names[1:]]])
    return df.select(id_col, *left).mapInArrow(digits, schema)
