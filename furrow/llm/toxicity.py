"""Toxicity of a text from its nearest labelled examples.

Terms are words and word beginnings.  The terms whose presence in a labelled sample goes with the toxic label span
the space; their inverse document frequencies are counted over all documents.  Examples and documents are TF-IDF
vectors of unit length.  A block-max inverted index over the examples gives the exact nearest ones by cosine: for
every block of examples the index knows the greatest weight of each term, which bounds the cosines inside, so
blocks that cannot hold a nearer example are never scored.  The neighbours vote with their cosines, and the share
of toxic examples among those without any such term is the prior.

Defined cases: a null or empty text, like any text without known terms, gets the prior; if there are no labelled
examples the prior is 0.5; repeated rows get the same score each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.labelled import fold, training_sample
from furrow.llm.tables import read_table, stored
from furrow.llm.words import slices, split_words

SAMPLE_ROWS = 20_000
TERMS = 4_000
NEIGHBOURS = 15
THRESHOLD = 0.5
#: Word beginnings that count as terms of their own, so that inflected and compound forms meet.
STEM_LENGTHS = (4, 5, 6)
#: Least log-likelihood ratio of a term and the label; far above chance even among millions of terms.
MIN_ASSOCIATION = 25.0
BLOCK = 64


def word_terms(word: str) -> list[str]:
    """The word itself and its beginnings, marked with a final ``*``."""
    bare = word.strip(".,;:!?\"'()[]|*&$%#")
    return [bare, *(f"{bare[:n]}*" for n in STEM_LENGTHS if len(bare) > n)] if bare else []


def _terms_of_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(label, term, documents) counted within each batch."""
    for batch in slices(batches):
        found = split_words(batch.column(0))
        terms = [word_terms(w) for w in found.vocabulary.to_pylist()]
        counts: dict[tuple[int, str], int] = {}
        for label, start, end in zip(batch.column(1).to_pylist(), found.starts[:-1], found.starts[1:], strict=True):
            for term in {t for code in np.unique(found.codes[start:end]) for t in terms[code]}:
                counts[label, term] = counts.get((label, term), 0) + 1
        keys = list(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.int32()), pa.array([k[1] for k in keys]), pa.array(counts.values())],
            ["label", "term", "n"],
        )


def _association(one: Column, zero: Column, ones: int, zeros: int) -> Column:
    """Log-likelihood ratio of a term's presence and the label."""
    everything = ones + zeros

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(F.lit(0.0))

    present = one + zero
    absent = everything - present
    return 2 * (
        part(one, present * ones / everything)
        + part(zero, present * zeros / everything)
        + part(ones - one, absent * ones / everything)
        + part(zeros - zero, absent * zeros / everything)
    )


def telling_terms(sample: DataFrame, most: int = TERMS) -> list[str]:
    """The terms that go most clearly with label 1, at most ``most``.  Equal texts count once."""
    texts = sample.groupBy("text").agg(F.max("label").alias("label"))
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    ones, zeros = sizes.get(1, 0), sizes.get(0, 0)
    if not ones or not zeros:
        return []
    counted = texts.mapInArrow(_terms_of_documents, "label int, term string, n long").groupBy("term")
    one = F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("one")
    counted = counted.agg(one, F.sum("n").alias("n")).withColumn("zero", F.col("n") - F.col("one"))
    likelier = F.col("one") * zeros > 3 * F.col("zero") * ones
    clear = counted.where(likelier).withColumn("g", _association(F.col("one"), F.col("zero"), ones, zeros))
    return [r["term"] for r in clear.where(F.col("g") >= MIN_ASSOCIATION).orderBy(F.desc("g"), "term").take(most)]


def term_counts(texts: pa.Array, places: dict[str, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the places of its known terms and how often they occur."""
    found = split_words(texts)
    known = [[places[t] for t in word_terms(w) if t in places] for w in found.vocabulary.to_pylist()]
    has_any = np.fromiter(map(bool, known), bool, len(known))
    marked = has_any[found.codes] if len(known) else np.zeros(0, bool)
    before = np.concatenate(([0], np.cumsum(marked)))
    codes = found.codes[marked]
    for start, end in zip(before[found.starts[:-1]], before[found.starts[1:]], strict=True):
        terms = [t for code in codes[start:end] for t in known[code]]
        yield np.unique(np.array(terms, np.int64), return_counts=True)


def document_frequencies(docs: DataFrame, terms: list[str]) -> np.ndarray:
    """In how many of all documents each term occurs."""
    places = {t: i for i, t in enumerate(terms)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(places), np.int64)
        for batch in slices(batches):
            for found, _ in term_counts(batch.column(0), places):
                total[found] += 1
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    frequencies = np.zeros(len(terms), np.int64)
    counted = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    for row in counted.collect():  # at most one row a term
        frequencies[row["term"]] = row["n"]
    return frequencies


class Examples(NamedTuple):
    """Block-max inverted index of unit vectors; example ``i`` lies in block ``i // BLOCK``."""

    keys: np.ndarray
    toxic: np.ndarray
    postings: dict[int, tuple[np.ndarray, np.ndarray]]  # by term: examples in order, weights
    peaks: dict[int, tuple[np.ndarray, np.ndarray]]  # by term: blocks, greatest weight in each


def build_index(keys: list[int], toxic: list[int], vectors: list[tuple[np.ndarray, np.ndarray]]) -> Examples:
    """Index the examples, alike ones side by side so that most blocks have few terms."""
    order = sorted(range(len(keys)), key=lambda i: (vectors[i][0].tolist(), keys[i]))
    lists: dict[int, list[tuple[int, float]]] = {}
    for place, i in enumerate(order):
        for term, weight in zip(*vectors[i], strict=True):
            lists.setdefault(int(term), []).append((place, weight))
    postings, peaks = {}, {}
    for term, entries in lists.items():
        places, weights = np.array([e[0] for e in entries]), np.array([e[1] for e in entries])
        blocks, first = np.unique(places // BLOCK, return_index=True)
        postings[term], peaks[term] = (places, weights), (blocks, np.maximum.reduceat(weights, first))
    return Examples(np.array([keys[i] for i in order]), np.array([toxic[i] for i in order]), postings, peaks)


def nearest(index: Examples, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and cosines of the ``k`` nearest examples that share a term, nearest first, ties to the first place."""
    bounds = np.zeros(len(index.keys) // BLOCK + 1)
    used = [(index.postings[t], index.peaks[t], w) for t, w in zip(terms.tolist(), weights, strict=True) if t in index.postings]
    for _, (blocks, peaks), weight in used:
        bounds[blocks] += weight * peaks
    places, cosines = np.zeros(0, np.int64), np.zeros(0)
    for block in np.argsort(-bounds, kind="stable"):
        if bounds[block] <= 0 or (len(places) == k and bounds[block] < cosines[-1] - 1e-12):
            break
        scores = np.zeros(BLOCK)
        for (examples, values), _, weight in used:
            lo, hi = np.searchsorted(examples, (block * BLOCK, (block + 1) * BLOCK))
            scores[examples[lo:hi] - block * BLOCK] += weight * values[lo:hi]
        hits = np.flatnonzero(scores)
        places, cosines = np.concatenate((places, hits + block * BLOCK)), np.concatenate((cosines, scores[hits]))
        best = np.lexsort((places, -np.round(cosines, 12)))[:k]
        places, cosines = places[best], cosines[best]
    return places, cosines


def unit_vector(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    weights = (1 + np.log(counts)) * idf[terms] if len(terms) else np.zeros(0)
    return terms, weights / max(np.linalg.norm(weights), 1e-12)


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every document; ``evidence`` lists its nearest examples with their cosines.

    At most ``sample_rows`` labelled documents outside the held-out fold serve as examples.
    """
    sample = stored(training_sample(docs, labels, "toxic", sample_rows), "examples")
    terms = telling_terms(sample)
    places = {t: i for i, t in enumerate(terms)}
    idf = np.log((1 + docs.count()) / (1 + document_frequencies(docs, terms))) + 1 if terms else np.zeros(0)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            vectors = [unit_vector(t, n, idf) for t, n in term_counts(batch.column(2), places)]
            lists = [pa.array([v[0] for v in vectors], pa.list_(pa.int64())), pa.array([v[1] for v in vectors], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], ["key", "toxic", "terms", "weights"])

    examples = sample.select(F.col("doc_id").cast("long"), F.col("label").cast("long"), "text")
    rows = examples.mapInArrow(weigh, "key long, toxic long, terms array<long>, weights array<double>").collect()
    plain = [r["toxic"] for r in rows if not r["terms"]]
    prior = sum(plain) / len(plain) if plain else 0.5
    known = [r for r in rows if r["terms"]]
    vectors = [(np.array(r["terms"]), np.array(r["weights"])) for r in known]
    index = docs.sparkSession.sparkContext.broadcast(
        build_index([r["key"] for r in known], [r["toxic"] for r in known], vectors)
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, tuple[float, list[dict]]] = {}
        for batch in slices(batches):
            if len(seen) > 50_000:
                seen.clear()
            found = []
            for some, counts in term_counts(batch.column(1), places):
                mark = some.tobytes() + counts.tobytes()
                if mark not in seen:
                    near, cosines = nearest(index.value, *unit_vector(some, counts, idf), NEIGHBOURS)
                    votes = cosines**2
                    score = (prior + votes @ index.value.toxic[near]) / (1 + votes.sum()) if len(near) else prior
                    pairs = zip(index.value.keys[near][:3].tolist(), cosines[:3].tolist(), strict=True)
                    seen[mark] = float(score), [{"doc_id": k, "cosine": c} for k, c in pairs]
                found.append(seen[mark])
            evidence = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64())]))
            columns = [batch.column(0), pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], evidence)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "evidence"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judge, "doc_id long, score double, evidence array<struct<doc_id: long, cosine: double>>"
    )
    return scored.select(
        "doc_id",
        F.coalesce(fold() == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the documents table."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
