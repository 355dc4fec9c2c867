"""Column roles, key sets, coefficients and search grids of the field preset.

The field dataset records soil, weather and crop observations with an
ordered three-level irrigation label.  Every operator takes these as
parameters; this module only gathers the defaults in one place.
"""

from __future__ import annotations

from fractions import Fraction

ID = "id"
TARGET = "Irrigation_Need"

# Ordered class labels: Low < Medium < High.
LABELS = ("Low", "Medium", "High")

# Stored column order of the labelled table.
FIELD_COLUMNS = (
    "id", "Soil_Type", "Soil_pH", "Soil_Moisture", "Organic_Carbon",
    "Electrical_Conductivity", "Temperature_C", "Humidity", "Rainfall_mm",
    "Sunlight_Hours", "Wind_Speed_kmh", "Crop_Type", "Crop_Growth_Stage",
    "Season", "Irrigation_Type", "Water_Source", "Field_Area_hectare",
    "Mulching_Used", "Previous_Irrigation_mm", "Region", "Irrigation_Need",
)

MEASURES = (
    "Soil_pH", "Soil_Moisture", "Organic_Carbon", "Electrical_Conductivity",
    "Temperature_C", "Humidity", "Rainfall_mm", "Sunlight_Hours",
    "Wind_Speed_kmh", "Field_Area_hectare", "Previous_Irrigation_mm",
)

CATEGORICALS = (
    "Soil_Type", "Crop_Type", "Crop_Growth_Stage", "Season",
    "Irrigation_Type", "Water_Source", "Mulching_Used", "Region",
)

# Ordered growth stages, coded 0..3.
GROWTH_STAGES = ("Sowing", "Vegetative", "Flowering", "Harvest")

# Column pairs with a smoothed pair encoding (smoothing 40), in this order.
ENCODING_PAIRS = (
    ("Crop_Type", "Crop_Growth_Stage"),
    ("Soil_Type", "Region"),
    ("Crop_Type", "Season"),
    ("Irrigation_Type", "Water_Source"),
    ("Crop_Type", "Region"),
    ("Crop_Growth_Stage", "Season"),
    ("Soil_Type", "Crop_Type"),
    ("Crop_Growth_Stage", "Region"),
    ("Soil_Type", "Crop_Growth_Stage"),
    ("Season", "Region"),
    ("Irrigation_Type", "Crop_Type"),
    ("Mulching_Used", "Crop_Type"),
    ("Mulching_Used", "Soil_Type"),
    ("Crop_Growth_Stage", "Irrigation_Type"),
)
SINGLE_SMOOTHING = 10.0
PAIR_SMOOTHING = 40.0

# Column pairs with a frequency encoding, besides the eight single columns.
COUNT_PAIRS = (
    ("Crop_Type", "Crop_Growth_Stage"),
    ("Crop_Type", "Season"),
    ("Soil_Type", "Region"),
    ("Irrigation_Type", "Water_Source"),
    ("Mulching_Used", "Crop_Type"),
)

# Group context: key sets and the measures summarised within them.
CONTEXT_KEYS = (
    ("Crop_Type",),
    ("Crop_Growth_Stage",),
    ("Season",),
    ("Crop_Type", "Crop_Growth_Stage"),
)
CONTEXT_MEASURES = (
    "Soil_Moisture", "Temperature_C", "Rainfall_mm", "Wind_Speed_kmh",
    "Humidity", "Previous_Irrigation_mm",
)

# Threshold flags: (output name, column, comparison, threshold).
THRESHOLD_FLAGS = (
    ("soil_lt_25", "Soil_Moisture", "<", 25.0),
    ("temp_gt_30", "Temperature_C", ">", 30.0),
    ("rain_lt_300", "Rainfall_mm", "<", 300.0),
    ("wind_gt_10", "Wind_Speed_kmh", ">", 10.0),
)

# Fixed linear class scores.  Terms, in order: intercept; the four threshold
# flags (soil, temp, rain, wind); growth stage Flowering, Harvest, Sowing,
# Vegetative; mulching No, Yes.
LOGIT_TERMS = (
    "intercept", "soil_lt_25", "temp_gt_30", "rain_lt_300", "wind_gt_10",
    "stage_Flowering", "stage_Harvest", "stage_Sowing", "stage_Vegetative",
    "mulch_No", "mulch_Yes",
)
LOGIT_COEFFICIENTS = {
    "Low": (16.3173, -11.0237, -5.8559, -10.85, -5.8284, -5.4155, 5.5073, 5.2299, -5.4617, -3.0014, 2.8613),
    "Med": (4.6524, 0.329, -0.0204, 0.1542, 0.0841, 0.3586, -0.1348, -0.3547, 0.3334, 0.1883, 0.0142),
    "High": (-20.9697, 10.6947, 5.8763, 10.6958, 5.7444, 5.0569, -5.3725, -4.8752, 5.1283, 2.8131, -2.8755),
}

# Measures with rounding flags.
ROUNDING_MEASURES = ("Soil_Moisture", "Temperature_C", "Rainfall_mm", "Humidity", "Previous_Irrigation_mm")

# Measures with decimal digit features, and the digit positions 10^p.
DIGIT_MEASURES = (
    "Soil_pH", "Soil_Moisture", "Organic_Carbon", "Electrical_Conductivity",
    "Temperature_C", "Humidity", "Rainfall_mm", "Sunlight_Hours",
    "Wind_Speed_kmh", "Field_Area_hectare", "Previous_Irrigation_mm",
)
DIGIT_POSITIONS = tuple(range(-4, 4))

# Hash holdout of the benchmark: fraction of ids in validation.
HOLDOUT_FRACTION = 0.2

# Benchmark split settings.
SPLIT_SEED = 42
SMOKE_TRAIN_ROWS = 80_000
SMOKE_VALID_ROWS = 20_000
INNER_FRACTION = 0.15
INNER_SEED = 244
ORDINAL_INNER_SEED = 143

# Decision search grids, as exact fractions.
SHIFT_COARSE = tuple(Fraction(k, 50) for k in range(-25, 51))
SHIFT_FINE_STEPS = tuple(Fraction(j, 500) for j in range(-10, 11))
BLEND_COARSE = tuple(
    (Fraction(i, 50), Fraction(j, 50))
    for i in range(0, 10) for j in range(0, 7)
    if Fraction(i, 50) + Fraction(j, 50) <= Fraction(18, 100)
)
BLEND_FINE_STEPS = tuple(Fraction(i, 250) for i in range(-5, 6))
BLEND_FINE_MAX = Fraction(2, 10)
ORDINAL_COARSE_NOT_LOW = tuple(Fraction(20, 100) + Fraction(i, 50) for i in range(0, 31))
ORDINAL_COARSE_HIGH = tuple(Fraction(5, 100) + Fraction(j, 50) for j in range(0, 38))
ORDINAL_FINE_STEPS = tuple(Fraction(i, 250) for i in range(-5, 6))

# Tolerance under which two class probabilities count as tied.
TIE_TOLERANCE = 1e-12
PROBABILITY_FLOOR = 1e-9
