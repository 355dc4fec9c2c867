"""Repeated passages against a count of every window."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from furrow.llm.repeated_passages import drop_repeated_passages, without_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Random words with passages planted in many texts, partly next to each other, and copies of whole texts."""
    rng = random.Random(3)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(300)]

    def some(n: int) -> list[str]:
        return rng.choices(words, k=n)

    passages = [some(n) for n in (11, 12, 13, 40, 90)]
    texts = []
    for i in range(120):
        parts = [some(rng.randint(0, 30)) for _ in range(3)]
        for _ in range(rng.randint(0, 2)):
            p = rng.choice(passages)
            start = rng.randint(0, 3)
            parts.insert(rng.randint(0, 3), p[start : len(p) - rng.randint(0, 3)])
        texts.append((" " if i % 3 else "\t\n ").join(w for part in parts for w in part))
    texts += texts[:5] + ["a " * 40, "b a " * 30, "", " \n", None, "one two", "\x1fx y " * 15, " ".join(some(30_000))]
    return texts


def plain_cut(texts: list[str | None], window: int) -> list[tuple[int, str]]:
    split = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    cuts = []
    for w in split:
        covered = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                covered.update(range(i, i + window))
        cuts.append((len(w), " ".join(x for i, x in enumerate(w) if i not in covered)))
    return cuts


@pytest.mark.parametrize("window", [12, 35, 3])
def test_cut_equals_a_count_of_all_windows(spark, window):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    got = without_repeated_passages(docs.repartition(4), window=window).orderBy("doc_id").collect()
    wanted = plain_cut(texts, window)
    assert [(r["n_words"], r["kept_text"]) for r in got] == wanted
    assert [r["n_removed"] for r in got] == [n - len(t.split(" ")) if t else n for n, t in wanted]


def test_columns_stay_and_odd_rows_have_defined_results(spark):
    schema = "doc_id long, text string, whole_ int, single int, first string"
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(1, passage, 1, 2, "a"), (1, passage, 1, 2, "a"), (None, passage + " end", None, None, None), (2, "alone", 3, 4, "b")]
    cut = drop_repeated_passages(spark.createDataFrame(rows, schema))
    assert cut.columns == ["doc_id", "text", "whole_", "single", "first"]
    found = sorted((tuple(r) for r in cut.collect()), key=str)
    assert found == sorted([(1, "", 1, 2, "a"), (1, "", 1, 2, "a"), (None, "end", None, None, None), (2, "alone", 3, 4, "b")], key=str)
    assert drop_repeated_passages(spark.createDataFrame([], schema)).count() == 0
