"""Hard negatives and vector codes against plain loops over the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from furrow.llm.hard_negatives import hard_negatives
from furrow.llm.vector_codes import compress, reassign

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, v int"


def table(spark, rows: int, seed: int = 5):
    """Made-up vectors around a few centres, with repeated vectors, ties and rows that can't take part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, 8))
    data = []
    for i in range(rows):
        v = centres[i % 4] * rng.uniform(0.5, 1.5) + rng.normal(size=8) * 0.3
        data.append((i, [float(np.float32(x)) for x in (data[i // 2][1] if i % 9 == 8 else v)], int(rng.integers(4)), "x", 1))
    odd = [(rows, None, 1), (rows + 1, [1.0, None] + [0.0] * 6, 1), (rows + 2, [float("nan")] + [0.0] * 7, 2),
           (rows + 3, [float("inf")] + [0.0] * 7, 2), (rows + 4, [1.0, 2.0], 0), (rows + 5, [], 0)]
    zero = [(rows + 6, [0.0] * 8, 3), (rows + 7, [0.5] * 8, None)]
    everything = data + [(*r, "x", 1) for r in odd + zero]
    return spark.createDataFrame(everything, SCHEMA), data + [(*r, "x", 1) for r in zero]


def plain_hard_negatives(rows, every: int) -> set:
    rows = [(i, np.floor(np.array(v) * 256).astype(int), label) for i, v, label, *_ in rows if label is not None]
    found = set()
    for a, va, la in (r for r in rows if r[0] % every == 0):
        scores = sorted((-int(va @ v), i, label) for i, v, label in rows if i != a)
        for p, i, _ in [s for s in scores if s[2] == la][:5]:
            fits = [s for s in scores if s[2] != la and -50 * p <= -100 * s[0] <= -95 * p]
            found |= {(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits[:3], 1)}
    return found


@pytest.mark.parametrize("block", [4_000, 60])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, block):
    monkeypatch.setattr("furrow.llm.hard_negatives.BLOCK_ROWS", block)
    monkeypatch.setattr("furrow.llm.hard_negatives.BUCKET_ROWS", 20)
    df, rows = table(spark, 400)
    got = {tuple(r) for r in hard_negatives(df, "vec_id", "embedding", "label", every=10).collect()}
    assert got == plain_hard_negatives(rows, 10)
    assert len(got) > 100


def test_hard_negatives_of_an_empty_table_and_of_a_lonely_anchor(spark):
    df, _ = table(spark, 20)
    assert hard_negatives(df.limit(0), "vec_id", "embedding", "label", every=10).count() == 0
    assert hard_negatives(df.where("vec_id = 10"), "vec_id", "embedding", "label", every=10).count() == 0


def plain_codes(rows, entries: int, rounds: int):
    ids = [r[0] for r in rows]
    points = np.floor(np.array([r[1] for r in rows]) * 1024).astype(int).reshape(len(rows), 4, -1)
    book = points[np.argsort(ids)[:entries]].transpose(1, 0, 2).copy()

    def nearest(p):
        squared = ((points[:, p, None] - book[p]) ** 2).sum(axis=2)
        return squared.argmin(axis=1), squared.min(axis=1)

    for _ in range(rounds):
        for p in range(4):
            code = nearest(p)[0]
            for e in set(code):
                part = points[code == e, p]
                book[p, e] = part.sum(axis=0) // len(part)
    found = [nearest(p) for p in range(4)]
    codes = np.stack([f[0] for f in found], axis=1).tolist()
    return {i: (c, int(e)) for i, c, e in zip(ids, codes, sum(f[1] for f in found), strict=True)}, book


def test_codes_equal_plain_rounds(spark):
    df, rows = table(spark, 500)
    codes, books = compress(df, "vec_id", "embedding", keep=["label", "v"], entries=16)
    wanted, book = plain_codes(rows, 16, 4)
    assert {r["id"]: (r["code"], r["error"]) for r in codes.collect()} == wanted
    assert (books == book).all()


def test_codes_of_few_rows_and_none(spark):
    df, rows = table(spark, 3)
    codes, books = compress(df.where("vec_id < 3").union(df.where("vec_id = 0")), "vec_id", "embedding")
    assert books.shape == (4, 4, 2)
    assert codes.agg({"error": "sum"}).first()[0] == 0
    codes, books = compress(df.limit(0), "vec_id", "embedding")
    assert codes.count() == 0 and books.size == 0


def test_bounds_spare_rows_that_cannot_change():
    """An entry that comes back has moved nowhere, though its moves add up to a long way."""
    rng = np.random.default_rng(1)
    points = rng.integers(-50, 50, (200, 2)).astype(float)
    book = np.array([[-40.0, 0], [40, 0], [0, 60]])
    own, bound, stamp = np.zeros(200, int), np.zeros(200), np.zeros(200, int)
    reassign(points, own, bound, stamp, [book[None]], 0)
    away = book + [[0, 0], [0, 0], [0, 500]]
    reassign(points, own, bound, stamp, [book[None], away[None], book[None]], 0)
    assert (stamp == 0).mean() > 0.9  # not measured again
    assert (own == ((points[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)).all()
