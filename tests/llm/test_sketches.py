"""The parity sketch rules out only pairs that are not similar."""

import numpy as np
from pyspark.sql import functions as F

from furrow.llm import near_duplicates as nd


def test_sketches_never_rule_out_a_similar_pair(spark):
    rng = np.random.default_rng(7)
    rows, similar = [], []
    for size in (1, 5, 60, 400, 5000):
        for share in (0.0, 0.5, 0.84, 0.86, 0.9, 1.0):  # of two equally large sets; 6/7 gives a similarity of 0.75
            both = round(size * share)
            pool = rng.integers(0, 2**63, 2 * size - both).astype(np.uint64)
            left, right = pool[:size], pool[size - both :]
            rows.append((size, size, nd.parity_sketch(left).tolist(), nd.parity_sketch(right).tolist()))
            similar.append(100 * both >= nd.SIMILARITY_PERCENT * (2 * size - both))
    rows.append((3, 3, None, rows[0][3]))  # an id with several texts has no sketch
    df = spark.createDataFrame(rows, "n long, n_a long, sketch array<long>, sketch_a array<long>").coalesce(1)
    kept = [r[0] for r in df.select(nd._may_be_similar("sketch", "sketch_a").alias("kept")).collect()]
    assert all(k for k, s in zip(kept, similar, strict=False) if s)
    assert kept[-1]
    assert kept.count(False) >= 8  # the sketch is of use


def test_pairs_at_the_threshold_share_a_bucket():
    rng = np.random.default_rng(8)
    for _ in range(6_000):
        hashes = rng.integers(0, 2**64, 80, np.uint64)  # 60 of 80 in both sets
        assert (nd.bands(np.sort(hashes[:70])) == nd.bands(np.sort(hashes[10:]))).any()


def test_rows_that_share_an_id_keep_their_links(spark):
    # Made-up texts: id 2 has two texts, and each of them is a near copy of another document.
    one = [f"a{n}" for n in range(60)]
    two = [f"b{n}" for n in range(60)]
    rows = [(1, one), (2, [*one[:-1], "x"]), (2, [*two[:-1], "y"]), (3, two), (4, ["c"] * 9), (None, one), (5, None)]
    docs = spark.createDataFrame([(i, w and " ".join(w)) for i, w in rows], "doc_id long, text string")
    found = nd.near_duplicates(docs).where(F.col("doc_id").isNotNull())
    assert {(r["doc_id"], r["component_id"]) for r in found.collect()} == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5)}
