from collections import Counter

from pyspark.sql import functions as F

from furrow import presets
from furrow.functions.hashing import id_bucket, in_holdout
from furrow.operators import splits
from furrow.sources.tables import read_table


def python_bucket(i: int) -> int:
    h = 0
    for ch in str(i):
        h = (131 * h + ord(ch)) % 1_000_000_007
    return h % 10_000


def test_bucket_examples(spark):
    df = spark.createDataFrame([(0,), (7,), (42,), (630000,), (-15,), (9223372036854775807,)], "id long")
    got = {r["id"]: r["b"] for r in df.select("id", id_bucket("id").alias("b")).collect()}
    assert got[0] == 48 and got[7] == 55 and got[42] == 6862 and got[630000] == 871
    assert got[-15] == python_bucket(-15)
    assert got[9223372036854775807] == python_bucket(9223372036854775807)


def test_bucket_matches_fold_on_many_ids(spark):
    df = spark.range(0, 5000).withColumn("b", id_bucket("id"))
    for r in df.collect():
        assert r["b"] == python_bucket(r["id"])


def test_bucket_of_text_ids_and_missing_ids(spark):
    ids = ["007", "12", "-3", "+5", "a b", "é1", "", None]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r["id"]: r["b"] for r in df.select("id", id_bucket("id").alias("b")).collect()}
    assert got == {i: None if i is None else python_bucket(i) for i in ids}


def test_holdout_of_number_ids_takes_no_text_apart(spark, capsys):
    spark.range(10).where(in_holdout("id")).explain()
    plan = capsys.readouterr().out
    assert "Filter" in plan and "substring" not in plan and "lambda" not in plan


def test_class_quotas_largest_remainder():
    assert splits.class_quotas({"Low": 5, "Medium": 3, "High": 2}, 3, presets.LABELS) == {"Low": 1, "Medium": 1, "High": 1}
    # Equal remainders go to the earlier label.
    assert splits.class_quotas({"Low": 1, "Medium": 1, "High": 1}, 2, presets.LABELS) == {"Low": 1, "Medium": 1, "High": 0}
    assert sum(splits.class_quotas({"Low": 7, "Medium": 11, "High": 13}, 9, presets.LABELS).values()) == 9


def test_stratified_split_exact_and_stable(spark, sf001):
    field = read_table(spark, sf001, "field_train")
    a = splits.stratified_split(field)
    rows = a.collect()
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids))
    n = Counter(r["label"] for r in rows)
    valid = Counter(r["label"] for r in rows if r["part"] == "valid")
    size = -(-sum(n.values()) // 5)
    assert valid == Counter(splits.class_quotas(n, size, presets.LABELS))
    # Membership does not depend on partitioning.
    b = splits.stratified_split(field.repartition(13))
    assert {(r["id"], r["part"]) for r in b.collect()} == {(r["id"], r["part"]) for r in rows}


def test_boundary_ranking_matches_global_order(spark):
    # Made-up rows: one class holds most rows, so its quota boundary falls inside a hash prefix.
    rows = spark.createDataFrame([(i, "Low" if i % 10 else "High") for i in range(3000)], "id long, label string")
    marked = splits.stratified_assign(rows, {"Low": 1234, "High": 77}, seed=7, prefix_bits=4).collect()
    chosen = {r["id"] for r in marked if r["selected"]}
    h = {r["id"]: r["h"] for r in rows.select("id", F.xxhash64(F.lit(7), "id").alias("h")).collect()}
    expect = set()
    for lab, q in (("Low", 1234), ("High", 77)):
        ids = sorted((i for i in range(3000) if ("Low" if i % 10 else "High") == lab), key=lambda i: (h[i], i))
        expect |= set(ids[:q])
    assert chosen == expect


def test_benchmark_split_nested(spark, sf001):
    t = splits.benchmark_split_with_labels(read_table(spark, sf001, "field_train")).collect()
    for r in t:
        if r["smoke_split"] != "unused":
            assert r["smoke_split"] == r["benchmark_split"]


def test_hash_split_parts(spark, sf0001):
    field = read_table(spark, sf0001, "field_train")
    got = splits.hash_split(field).collect()
    ids = {r["id"] for r in field.select("id").collect()}
    assert {r["id"] for r in got} == ids
    for r in got:
        assert r["bucket"] == python_bucket(r["id"])
        assert r["part"] == ("valid" if r["bucket"] < 2000 else "train")


def test_splits_leave_no_cached_tables(spark):
    rows = spark.range(500).selectExpr("id", "element_at(array('Low', 'Medium', 'High'), int(id % 3) + 1) AS Irrigation_Need")
    cached = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert splits.stratified_subset(rows, n=90).count() == 90
    assert splits.benchmark_split_table(rows, smoke_train_rows=60, smoke_valid_rows=30).count() == 500
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) == cached
