from pyspark.sql import functions as F

from furrow.operators.features import digit_columns, digit_features, millionth_columns

VALUES = [None, float("nan"), 0.0, -0.3, 12.3456785, 0.0000005, -0.0000005, 1234.5, 999999.9999995, -7.0, 98765432.125, 1e17,
          2.675, 0.1234564999]


def test_millionths_are_those_of_decimals(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(VALUES)], "id int, x double")
    exact = F.pmod(F.col("x").try_cast("decimal(24,6)"), F.lit(10_000)) * 1_000_000
    rows = df.select("x", millionth_columns(["x"], [3])[0].alias("got"), exact.cast("long").alias("want")).collect()
    assert [r["got"] for r in rows] == [r["want"] for r in rows]
    assert rows[3]["got"] == 9_999_700_000 and rows[0]["got"] is None and rows[1]["got"] is None


def test_digit_features_have_the_values_of_digit_columns(spark):
    df = spark.createDataFrame([(i, v, 2.5) for i, v in enumerate(VALUES)], "id int, x double, y float")
    got = digit_features(df, measures=["x", "y"])
    want = df.select("id", *digit_columns(["x", "y"]))
    assert got.schema == want.schema
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
