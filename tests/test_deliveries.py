from furrow.operators.deliveries import ambiguous_ids, drift_profile, merge_delivery

SCHEMA = "id long, m double, t string, y string"
NAN = float("nan")


def _profile(old, new):
    rows = drift_profile(old, new, ["m"], ["t", "y"]).collect()
    return {(r["column"], r["statistic"], r["level"]): (r["old_value"], r["new_value"]) for r in rows}


def test_drift_between_two_deliveries(spark):
    old = spark.createDataFrame([(1, 1.0, "a", "Low"), (1, 3.0, "A", None), (2, NAN, "a", "Low"), (3, None, None, "x")],
                                SCHEMA)
    new = spark.createDataFrame([(1, -999.0, "b", "Low")], SCHEMA)
    found = _profile(old, new)
    assert found["m", "null_share", None] == (0.5, 0.0)
    assert found["m", "mean", None] == (2.0, -999.0) and found["m", "max", None] == (3.0, -999.0)
    assert found["m", "stddev", None] == (2**0.5, None)
    assert found["t", "level_share", "a"] == (0.5, 0.0) and found["t", "level_share", "b"] == (0.0, 1.0)
    for side in (0, 1):
        assert sum(v[side] for k, v in found.items() if k[0] == "t") == 1.0
    assert _profile(new, old) == {k: v[::-1] for k, v in found.items()}
    assert _profile(old, new.limit(0))["m", "null_share", None] == (0.5, None)


def test_a_delivery_updates_known_rows_and_adds_new_ones(spark):
    base = spark.createDataFrame([
        (1, 1.0, "a", "Low"), (1, 1.0, "a", "Low"), (2, 1.0, "a", "Low"), (2, 1.0, "b", "Low"),
        (3, NAN, "c", None), (4, 4.0, None, "Low"), (None, 1.0, "n", "Low")], SCHEMA).withColumnRenamed("m", "Soil_pH")
    delivery = spark.createDataFrame([
        (1, 2.0, None, "High"), (1, 2.0, None, "High"), (2, 9.0, "z", "Low"), (3, None, "c", None), (5, NAN, "e", "Low")],
        SCHEMA).withColumnRenamed("m", "Soil_pH")
    merged, aside = merge_delivery(base, delivery)
    rows = {r["id"]: tuple(r)[1:] for r in merged.collect()}
    assert rows == {
        1: (2.0, "a", "High", "updated", ["Soil_pH", "y"]), 3: (None, "c", None, "unchanged", []),
        4: (4.0, None, "Low", "unchanged", []), 5: (None, "e", "Low", "added", [])}
    assert sorted((r["id"] or 0, r["source"]) for r in aside.collect()) == [
        (0, "base"), (2, "base"), (2, "base"), (2, "delivery")]
    again = {r["id"]: tuple(r)[1:] for r in merge_delivery(merged.select(*base.columns), delivery)[0].collect()}
    assert {k: again[k] for k in rows} == {k: (*v[:3], "unchanged", []) for k, v in rows.items()}


def test_ambiguous_ids_are_found_without_moving_rows(spark, capsys):
    rows = spark.createDataFrame([
        (1, 1.0, "a", None), (1, 1.0, None, "a"), (2, 1.0, "a", "b"), (2, 1.0, "a", "b"), (3, 0.0, "a", "b"),
        (3, -0.0, "a", "b"), (4, None, "a", "b"), (4, 2.0, "a", "b")], SCHEMA)
    found = ambiguous_ids(rows)
    assert sorted(r["id"] for r in found.collect()) == [1, 4]
    found.explain()
    assert "struct(" not in capsys.readouterr().out
