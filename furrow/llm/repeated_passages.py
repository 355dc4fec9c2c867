"""Passages that occur more than once in a corpus, found by parsing every document relative to the corpus itself.

A window is a run of ``WINDOW`` words.  Its anchor is the run of ``ANCHOR`` words inside it with the least hash, so equal
windows have equal anchors wherever they stand.  Neighbouring windows with the same anchor form a phrase.  The distinct
phrases of all documents are the reference blocks, indexed by their anchors.  Every document is factored greedily
against them: a phrase that the index holds from another place extends the current factor by all of its windows.

A factor ends at a phrase that is nowhere else as a whole, mostly because the passage around it begins or ends there.
At these boundaries the single windows are compared with those of all blocks with the same anchor, so that not one
repeated window is lost.  What is left are the windows that occur once; all others make up the duplicate spans.

Phrases are counted before they are shuffled further, and a phrase or window that occurs once brings its only place with
it, so no task ever holds all places of a frequent passage.

Defined cases: a null or empty text has no words; texts of fewer words than a window have no spans; repeated rows are
repeated passages; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.tables import read_table, spare_name, stored
from furrow.llm.words import Words, slices, split_words, word_hashes

WINDOW = 35
ANCHOR = 8
#: An anchor with more than this share of all phrases is frequent; there can't be more of them than its inverse.
FREQUENT = 1 / 10_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Runs:
    """Hashes of any run of words of a batch of texts, from sums over all words before a place."""

    def __init__(self, words: Words):
        count = len(words.codes)
        powers = np.full(count + 1, _BASE, np.uint64)
        inverse = np.full(count + 1, _INVERSE, np.uint64)
        powers[0] = inverse[0] = 1
        self.inverse = np.multiply.accumulate(inverse)
        terms = word_hashes(words) * np.multiply.accumulate(powers)[:-1]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        return (mixed ^ (mixed >> np.uint64(31))).view(np.int64)


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values the place of its least one, the first of equals."""
    least, place, covered = values, np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        later = least[step:] < least[:-step]
        least = np.where(later, least[step:], least[:-step])
        place = np.where(later, place[step:], place[:-step])
        covered += step
    return place


class Phrases(NamedTuple):
    """Phrase ``i`` consists of the windows ``first[i]`` to ``last[i]``, counted over the words of all texts."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray


def phrases(words: Words, runs: Runs, window: int) -> Phrases:
    length = min(ANCHOR, window)
    count = len(words.codes)
    texts = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
    if count < window:
        return Phrases(*[np.zeros(0, np.int64)] * 4)
    begins = np.arange(count - length + 1)
    grams = runs.hashes(begins, begins + length)
    place = least_places(grams, window - length + 1)
    inside = np.flatnonzero(texts[: len(place)] == texts[window - 1 : window - 1 + len(place)])
    if not len(inside):
        return Phrases(*[np.zeros(0, np.int64)] * 4)
    place = place[inside]
    new = np.concatenate(([True], (place[1:] != place[:-1]) | (inside[1:] != inside[:-1] + 1)))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(inside)) - 1
    return Phrases(texts[inside[first]], inside[first], inside[last], grams[place[first]])


def _parse(window: int):
    """Map (``doc``, ``digest``, text) to the phrases of each text; places count from the start of the text."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column(2), fold_case=False)
            runs = Runs(words)
            p = phrases(words, runs, window)
            begin = words.starts[p.text]
            columns = [batch.column(0).take(pa.array(p.text)), batch.column(1).take(pa.array(p.text)), pa.array(p.anchor),
                       pa.array(runs.hashes(p.first, p.last + window)),
                       pa.array((p.first - begin).astype(np.int32)), pa.array((p.last - begin).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "digest", "anchor", "phrase", "first", "last"])

    return parse


def _ranges(column: pa.Array) -> tuple[np.ndarray, pa.StructArray]:
    """The elements of a column of lists, and for each of them its row."""
    return np.repeat(np.arange(len(column)), pc.fill_null(pc.list_value_length(column), 0)), column.flatten()


def _windows(window: int):
    """Map texts and some of their phrases to (``anchor``, ``window``) and the place of each single window."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), fold_case=False)
            owner, found = _ranges(batch.column("phrases"))
            first, last = (found.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("first", "last"))
            many = last - first + 1
            phrase = np.repeat(np.arange(len(first)), many)
            place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + first[phrase]
            begin = words.starts[owner[phrase]] + place
            columns = [batch.column(c).take(pa.array(owner[phrase])) for c in ("doc", "digest")]
            columns += [found.field(c).take(pa.array(phrase)) for c in ("anchor", "places")]
            columns += [pa.array(Runs(words).hashes(begin, begin + window)), pa.array(place.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "digest", "anchor", "places", "window", "first"])

    return expand


def _cut(window: int):
    """Map each text and the windows that occur nowhere else to the words that no repeated window covers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), fold_case=False)
            count, sizes = len(words.codes), np.diff(words.starts)
            owner, single = _ranges(batch.column("single"))
            first, last, sign = (single.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3))
            begin = words.starts[owner]
            steps = np.bincount(begin + first, sign, count + 1) - np.bincount(begin + last + 1, sign, count + 1)
            ends = np.repeat(words.starts[1:], sizes)
            repeated = (np.arange(count) + window <= ends) & (np.cumsum(steps)[:count] == 0)
            open_windows = np.cumsum(repeated)
            open_windows[window:] -= open_windows[:-window].copy()
            kept = open_windows == 0
            offsets = np.concatenate(([0], np.cumsum(kept)))[words.starts].astype(np.int64)
            texts = pa.LargeListArray.from_arrays(pa.array(offsets), words.vocabulary.take(pa.array(words.codes[kept])))
            removed = sizes - np.diff(offsets)
            columns = [batch.column("row"), pa.array(sizes), pa.array(removed), pc.binary_join(texts, " ").cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n_words", "n_removed", "kept_text"])

    return cut


def _of_repeated(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` stands on several rows, also where a few keys hold most of them."""
    counts = stored(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-keys")
    limit = F.lit(rows.count() * FREQUENT)
    frequent = F.broadcast(counts.where(F.col("n") > limit).select(key))  # at most 1 / FREQUENT keys
    rare = counts.where(F.col("n") <= limit).select(key)
    return rows.join(frequent, key, "left_semi").union(rows.join(frequent, key, "left_anti").join(rare, key, "left_semi"))


def _single_windows(rows: DataFrame, window: int) -> DataFrame:
    """Runs of windows by ``doc``, ``digest``, ``first``, ``last`` and ``sign``.

    A window whose words occur nowhere else lies in one run more with the sign 1 than with -1, any other in as many.
    """
    columns = "doc long, digest long, anchor long, phrase long, first int, last int"
    found = rows.select("doc", "digest", "text").mapInArrow(_parse(window), columns)
    place = ["doc", "digest", "first", "last"]
    # Columns taken by ``first`` in one aggregation come from one row, so they name one place of the phrase.
    blocks = found.groupBy("anchor", "phrase").agg(F.count(F.lit(1)).alias("places"), *[F.first(c).alias(c) for c in place])
    blocks = stored(blocks, "reference-blocks")
    shared = stored(_of_repeated(blocks, "anchor").drop("phrase"), "boundary-blocks")
    phrase = F.struct("anchor", "places", "first", "last")
    boundaries = shared.groupBy("doc", "digest").agg(F.collect_list(phrase).alias("phrases"))
    # All columns of ``rows`` go along, so that Spark shuffles the texts once for this join and the one that cuts them.
    several = rows.join(boundaries, ["doc", "digest"])
    columns = "doc long, digest long, anchor long, places long, window long, first int"
    compared = several.mapInArrow(_windows(window), columns).groupBy("anchor", "window")
    compared = compared.agg(F.sum("places").alias("places"), *[F.first(c).alias(c) for c in ("doc", "digest", "first")])
    alone = compared.where("places = 1").select("doc", "digest", "first", F.col("first").alias("last"), F.lit(1))
    # A phrase at a boundary is taken back, as its windows were compared one by one.
    whole = blocks.where("places = 1").select(*place, F.lit(1).alias("sign"))
    return whole.union(shared.where("places = 1").select(*place, F.lit(-1))).union(alone)


def without_repeated_passages(docs: DataFrame, keep: Sequence[str] = ("doc_id",), window: int = WINDOW) -> DataFrame:
    """The columns ``keep`` of each row with the word count, removed words and what is left of its ``text``.

    A word is removed if it lies in a run of ``window`` words that also starts at another place in any text.  The words
    kept are joined by one space.
    """
    digest = F.xxhash64(*keep, "text")
    key: Column = F.xxhash64(F.lit(7), "text", *keep)
    rows = docs.select(key.alias("doc"), digest.alias("digest"), "text", F.struct(*keep).alias("row"))
    # Rows alike in all of this are given the same single windows: none, as each repeats the other.
    single = _single_windows(rows, window).groupBy("doc", "digest")
    single = single.agg(F.collect_list(F.struct("first", "last", "sign")).alias("single"))
    joined = rows.join(single, ["doc", "digest"], "left").select("row", "text", "single")
    kept = joined.schema["row"].dataType.simpleString()
    done = joined.mapInArrow(_cut(window), f"row {kept}, n_words long, n_removed long, kept_text string")
    return done.select("row.*", "n_words", "n_removed", "kept_text")


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with all their columns, their texts without the passages that occur more than once."""
    others = spare_name(docs, "others_")
    rows = docs.select("text", F.struct(F.lit(0).alias(others), *[c for c in docs.columns if c != "text"]).alias(others))
    cut = without_repeated_passages(rows, [others], window=window)
    return cut.select(*[F.col("kept_text" if c == "text" else f"{others}.`{c}`").alias(c) for c in docs.columns])


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many of them stand in repeated passages, and a digest of the others."""
    cut = without_repeated_passages(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
