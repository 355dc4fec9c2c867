"""Quality rules, quality classifier, toxicity and personal data on small rows made up for the tests."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.llm import labelled, private_data, quality_classifier, quality_rules, toxicity

PROSE = " ".join(f"word{i} and then thing{i * 7}" for i in range(15))
TEXTS = [
    PROSE,
    PROSE,
    None,
    "",
    " \n\t ",
    "short text",
    "one two three four five six seven eight nine " * 5,
    "\n".join(["the same line again"] * 9),
    "é😀 " * 30 + "#*|",
    " ".join(f"w{i}" for i in range(9000)),
]


def documents(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, words_ string")


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_statistics_match_a_plain_count(spark):
    found = {r["doc_id"]: r for r in quality_rules.quality_report(documents(spark, TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert found[0].kept and found[9].kept


def test_filter_keeps_prose_and_its_columns(spark):
    kept = quality_rules.quality_filter(documents(spark, TEXTS))
    assert kept.columns == ["doc_id", "text", "words_"]
    assert {0, 1, 9} <= {r["doc_id"] for r in kept.collect()} <= {0, 1, 8, 9}
    assert quality_rules.quality_filter(documents(spark, [])).count() == 0


def test_rules_that_reject_more_for_less_run_first():
    rule = quality_rules.Rule
    found = [
        quality_rules.Measured(rule("slow", None), 1.0, 0.5),
        quality_rules.Measured(rule("idle", None), 0.1, 0.0),
        quality_rules.Measured(rule("fast", None), 0.1, 0.4),
    ]
    assert [r.name for r in quality_rules.in_order(found)] == ["fast", "slow", "idle"]


@pytest.fixture(scope="module")
def learned(spark):
    """Made-up documents: those with odd ids shout, and every fifth holds an invented insult."""
    texts = [(f"W{i} AND!! " if i % 2 else f"w{i} and so on ") * 12 + ("grumblewort" if i % 5 == 0 else "") for i in range(300)]
    rows = [(i, int(i % 2 == 0), int(i % 5 == 0)) for i in range(300)]
    return documents(spark, texts), spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_held_out_documents_are_told_apart(spark, learned, label):
    docs, labels = learned
    score = quality_classifier.score_quality if label == "quality" else toxicity.score_toxicity
    rows = score(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 30 and all(r["predicted"] == r[label] and 0 <= r["score"] <= 1 for r in rows)


@pytest.mark.parametrize("score", [quality_classifier.score_quality, toxicity.score_toxicity])
def test_scores_without_labels_and_texts(spark, score):
    docs, none = documents(spark, [None, "", "a"]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r["score"] for r in score(docs, none).collect()] == pytest.approx([0.5] * 3)
    assert score(documents(spark, []), none).count() == 0


def test_held_out_fold_is_the_checksum_of_the_id(spark):
    import zlib

    rows = spark.range(50).select("id", labelled.fold("id").alias("f")).collect()
    assert all(r["f"] == zlib.crc32(str(r["id"]).encode()) % 5 for r in rows)


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(1)
    dense = np.where(rng.random((500, 30)) < 0.15, rng.random((500, 30)), 0)
    vectors = [toxicity.unit_vector(np.flatnonzero(v), v[np.flatnonzero(v)] + 1, np.ones(30)) for v in dense]
    index = toxicity.build_index(list(range(500)), [0] * 500, vectors)
    full = np.zeros((500, 30))
    for row, (terms, weights) in zip(full, vectors, strict=True):
        row[terms] = weights
    for terms, weights in vectors[:40]:
        query = np.zeros(30)
        query[terms] = weights
        expected = np.sort(full @ query)[::-1][:7]
        assert toxicity.nearest(index, terms, weights, 7)[1] == pytest.approx(expected[expected > 0])


#: Invented addresses and numbers.
PRIVATE = [
    "write a@b.com_x@y.org or a@b@c.com.",
    "hosts 1.2.3.4.5.6.7.8 0001.2.3.4 256.1.1.1 1.2.3.99999999999",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112",
    "é😀 call +1 (499) 555-6503 or +12 34",
    "9" * 40_000,
    None,
    "",
]
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def is_valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    return kind == "email" or (13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15)


def test_spans_match_the_plain_patterns(spark):
    for row in private_data.private_spans(documents(spark, PRIVATE)).collect():
        text = (PRIVATE[row["doc_id"]] or "")[:4000 if row["doc_id"] == 4 else None]
        spans = [f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text) if is_valid(k, m[0])]
        assert row["spans"] == ",".join(spans)
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()


def test_terms_that_give_a_value_away_are_replaced(spark):
    """Invented letters of one person: the nickname always comes with the address, so it discloses it."""
    with_address = [f"note{i} says zorbel writes from z@mail.test about topic{i} {PROSE[i * 30 : i * 30 + 60]}" for i in range(6)]
    docs = documents(spark, [*with_address, "zorbel was here", *[f"a note says it writes from home about {i}" for i in range(20)]])
    texts = {r["doc_id"]: r["text"] for r in private_data.sanitised(docs).collect()}
    assert texts[6] == "<term> was here"
    assert "<email>" in texts[0] and texts[7] == "a note says it writes from home about 0"
    assert docs.where(F.lit(False)).transform(private_data.sanitised).count() == 0


def test_copies_neither_hide_nor_make_a_disclosure(spark):
    """Invented letters: one is copied often with small edits, others of the same address are independent."""
    copy = [f"u{i} " + PROSE[:600] + " quendor x9 a@mail.test" for i in range(150)]
    rng = np.random.default_rng(3)
    alone = [" ".join(f"v{k}" for k in rng.integers(0, 10**6, 40)) + " x9 (a@mail.test)" for _ in range(12)]
    docs = documents(spark, [*copy, *alone, "x9 and quendor", "a@mail.test"])
    texts = {r["doc_id"]: r["text"] for r in private_data.sanitised(docs).collect()}
    assert texts[162] == "<term> and quendor"
    assert texts[161].endswith(" <term> (<email>)")
