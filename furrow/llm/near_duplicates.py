"""Near-duplicate documents by MinHash with one permutation.

A document is the set of its distinct five-word shingles.  One hash function deals the shingles to bins, the
least hash of each bin is the signature, and an empty bin borrows from a bin that a fixed random order assigns to
it (optimal densification).  Signatures are cut into bands; documents equal in a band share a bucket.

Documents with equal sets form one class first.  In each bucket the members are then compared with one
centre only, a star of links instead of all pairs.  Buckets whose members still lie in several components are taken
up again: the members outside a bucket's largest component become its next centres and meet the members of other
components, until one component is left.  No pair that could join two components goes untested, and a large group of
copies is never compared with itself.  Buckets with the same members count as one.  A small parity sketch of each set gives a lower bound of how many shingles two
sets do not share; pairs that this bound already rules out are not compared.  Every link is confirmed on the full
shingle sets of both texts.

Defined cases: null and empty texts have no shingles and are linked with nothing; a text of fewer than five words
is one shingle; repeated rows are exact copies; rows sharing a doc_id with different texts count as linked; a row
without doc_id is linked with nothing; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.components import connected_components
from furrow.llm.tables import read_table, spare_name, stored
from furrow.llm.words import shingle_sets, slices

SIMILARITY_PERCENT = 75
#: 128 bands of 8 rows: a pair at the similarity of 0.75 misses all of them about once in 730,000, while texts that
#: share only a passage rarely meet.
BIN_BITS = 10
BAND_ROWS = 8
CENTRES = 32
#: Bits of the parity sketch are held in this many 64-bit numbers.
SKETCH_WORDS = 16

DESCRIPTION = {
    "doc_id": "long", "n_shingles": "long", "class": "binary", "bands": "array<long>", "sketch": "array<long>"
}

#: For each bin the order in which it looks for a filled bin, the bin itself first.
_ORDER = np.array(
    [[b, *np.random.default_rng(b).permutation(np.delete(np.arange(1 << BIN_BITS), b))] for b in range(1 << BIN_BITS)]
)
_EDGES = np.arange(1 << BIN_BITS, dtype=np.uint64) << np.uint64(64 - BIN_BITS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Densified one-permutation MinHash of a sorted, non-empty set of 64-bit hashes."""
    first = np.searchsorted(shingles, _EDGES)
    filled = np.diff(first, append=len(shingles)) > 0
    source = np.arange(len(filled))
    empty, tried = np.flatnonzero(~filled), 1
    while len(empty):  # look at a few more places of the order each time
        hits = filled[_ORDER[empty, tried : 8 * tried]]
        found = hits.any(axis=1)
        source[empty[found]] = _ORDER[empty[found], tried + np.argmax(hits[found], axis=1)]
        empty, tried = empty[~found], 8 * tried
    return shingles[first[source]]


def bands(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the signature."""
    rows = signature(shingles).reshape(-1, BAND_ROWS)
    keys = np.arange(1, len(rows) + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = (keys ^ rows[:, k]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of 1,024 bins whether it holds an odd number of the hashes, packed into 64-bit numbers.

    A bin in which two sketches differ holds at least one hash that only one of the sets has.
    """
    bits = SKETCH_WORDS * 64
    held = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((held & 1).astype(np.uint8)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sizes, classes, keys, sketches = [], [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            classes.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            keys.append(bands(shingles) if len(shingles) else None)
            sketches.append(parity_sketch(shingles) if len(shingles) else None)
        columns = [
            batch.column(0),
            pa.array(sizes, pa.int64()),
            pa.array(classes, pa.binary()),
            pa.array(keys, pa.list_(pa.int64())),
            pa.array(sketches, pa.list_(pa.int64())),
        ]
        yield pa.RecordBatch.from_arrays(columns, list(DESCRIPTION))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, text of a, b, text of b) that are similar enough."""
    for batch in slices(batches, 200):
        centres = batch.column(0).to_numpy(zero_copy_only=False)
        keep = np.zeros(batch.num_rows, bool)
        texts = batch.column(1)  # rows of one centre follow each other, but an id may have several texts
        other_text = pc.fill_null(pc.not_equal(texts.slice(1), texts.slice(0, len(texts) - 1)), True)
        new = (centres[1:] != centres[:-1]) | other_text.to_numpy(zero_copy_only=False)
        changed = np.flatnonzero(np.concatenate(([True], new)))
        own = list(shingle_sets(texts.take(pa.array(changed))))
        run = np.searchsorted(changed, np.arange(batch.num_rows), side="right") - 1
        for row, other in enumerate(shingle_sets(batch.column(3))):
            both = len(np.intersect1d(own[run[row]], other, assume_unique=True))
            union = len(own[run[row]]) + len(other) - both
            keep[row] = union > 0 and 100 * both >= SIMILARITY_PERCENT * union
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2)], ["a", "b"]).filter(pa.array(keep))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full texts are similar; the hot side, the centre ``a``, is joined last."""
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    wanted = pairs.join(second, "b").join(first, "a")
    return wanted.select("a", "text_a", "b", "text_b").mapInArrow(_similar, "a long, b long")


def _could_link(n: str, m: str) -> Column:
    """Sets whose sizes differ by more than the similarity allows can't be similar."""
    return 100 * F.least(n, m) >= SIMILARITY_PERCENT * F.greatest(n, m)


def _may_be_similar(left: str, right: str) -> Column:
    """False only where the sketches prove that the sets differ in too many shingles.

    With s the sum of both sizes and d the shingles in one set only, the similarity is (s - d) / (s + d).
    """
    pairs = [F.col(left)[k].bitwiseXOR(F.col(right)[k]) for k in range(SKETCH_WORDS)]
    apart = sum((F.bit_count(p) for p in pairs[1:]), F.bit_count(pairs[0]))
    enough = (100 - SIMILARITY_PERCENT) * (F.col("n") + F.col("n_a")) >= (100 + SIMILARITY_PERCENT) * apart
    return F.coalesce(enough, F.lit(True))


def _shared_buckets(members: DataFrame) -> DataFrame:
    """Buckets with ``many`` (two or more) members; of those with the same members one, which stands for ``times``."""
    held = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("many"), F.bit_xor(F.xxhash64("id")).alias("x"),
        F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("y"))
    alike = held.where("many > 1").groupBy("many", "x", "y")
    return alike.agg(F.min("bucket").alias("bucket"), F.count(F.lit(1)).alias("times")).drop("x", "y")


def _spread(members: DataFrame, components: DataFrame) -> DataFrame:
    """The members, with their ``component``, of the buckets that reach into several components.

    ``outside`` marks those that are not in their bucket's largest component.
    """
    own = [c for c in members.columns if c not in ("id", "bucket", "component", "outside")]
    # Components are looked up once a text, not once for each of its buckets, of which there is at most one a band.
    texts = members.groupBy("id").agg(*[F.first(c).alias(c) for c in own], F.collect_list("bucket").alias("buckets"))
    named = texts.join(components.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("id", *own, F.coalesce("component", "id").alias("component"), F.explode("buckets").alias("bucket"))
    sizes = named.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("size", "component")).alias("top"), F.count(F.lit(1)).alias("k"))
    largest = largest.where("k > 1").select("bucket", F.col("top.component").alias("top"))
    return named.join(largest, "bucket").withColumn("outside", F.col("component") != F.col("top")).drop("top")


def _undecided(members: DataFrame, links: DataFrame, components: DataFrame) -> DataFrame:
    """The members of the buckets in which someone is in another component than the centre.

    Most buckets of a large group are settled by the links with their centre, so only the few members without such a
    link are looked up.
    """
    apart = members.select("bucket", F.col("centre.id").alias("a"), F.col("id").alias("b"))
    apart = apart.join(links, ["a", "b"], "left_anti")
    for side in ("b", "a"):
        apart = apart.join(components.toDF(side, f"of_{side}"), side, "left")
    apart = apart.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b"))
    return members.join(apart.select("bucket").distinct(), "bucket", "left_semi")


def near_duplicate_links(described: DataFrame, texts: DataFrame) -> DataFrame:
    """(``node``, ``component``) of the classes that are linked with others.

    Centres are the members that share buckets with the most others: in a group of edited copies the text they
    stem from, which is similar to all of them while they may not be to each other.
    """
    classes = described.where("class is not null and doc_id is not null").groupBy("class")
    classes = classes.agg(F.min(F.struct("doc_id", F.col("n_shingles").alias("n"), "bands")).alias("c"))
    members = classes.select(F.col("c.doc_id").alias("id"), F.col("c.n").alias("n"), F.explode("c.bands").alias("bucket"))
    members = stored(members.join(_shared_buckets(members), "bucket"), "shared-buckets")
    company = members.groupBy("id").agg((-F.sum(F.col("many") * F.col("times"))).alias("company"))
    members = members.join(company, "id").select("bucket", "id", "n", F.struct("company", "id").alias("rank"))
    centre = members.groupBy("bucket").agg(F.min(F.struct("rank", "id", "n")).alias("centre"))
    members = stored(members.join(centre, "bucket"), "bucket-members").where("id != centre.id")
    stars = members.where(_could_link("n", "centre.n")).select(F.col("centre.id").alias("a"), F.col("id").alias("b"))
    stars = stored(stars.distinct(), "star-pairs")
    # Only texts that share a bucket are compared; every round reads these instead of the whole table.
    met = stored(stars.select("a").union(members.select("id")).distinct().toDF("doc_id"), "met")
    texts = stored(texts.join(met, "doc_id", "left_semi"), "met-texts")
    links = stored(_confirmed(stars, texts), "links")
    components = connected_components(links)
    # The centre of each star has met every member, so it is done.
    left = _spread(_undecided(members, links, components).select("bucket", "id", "n", "rank"), components)
    # An id with several texts has no sketch of its own, so its pairs are all compared.
    sketches = described.join(met, "doc_id", "left_semi").groupBy(F.col("doc_id").alias("id"))
    sketches = sketches.agg(F.when(F.min("class") == F.max("class"), F.first("sketch")).alias("sketch"))
    left = left.join(sketches, "id")
    left, centres_a_round = stored(left, "open-buckets"), CENTRES
    while not left.isEmpty():
        order = Window.partitionBy("bucket").orderBy("rank")
        outside = left.where("outside").withColumn("place", F.row_number().over(order))
        outside = stored(outside, "outside")
        members = left.where("not outside").withColumn("place", F.lit(None).cast("int")).union(outside)
        centres = outside.where(F.col("place") <= centres_a_round).drop("outside")
        centres = centres.toDF(*[c if c == "bucket" else f"{c}_a" for c in centres.columns])
        new = F.col("place").isNull() | (F.col("place") > F.col("place_a"))
        pairs = members.join(centres, "bucket").where(new & _could_link("n", "n_a"))
        pairs = pairs.where(F.col("component") != F.col("component_a")).where(_may_be_similar("sketch", "sketch_a"))
        pairs = stored(pairs.select(F.col("id_a").alias("a"), F.col("id").alias("b")).distinct(), "pairs")
        found = stored(_confirmed(pairs, texts), "links")
        if not found.isEmpty():
            links = links.union(found)
            components = connected_components(links)
        left = members.where(F.col("place").isNull() | (F.col("place") > centres_a_round)).drop("place")
        left, centres_a_round = stored(_spread(left, components), "open-buckets"), 4 * centres_a_round
    return components


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each document its shingle count, component (smallest linked doc_id) and whether it is the one kept."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(texts.mapInArrow(_describe, ", ".join(f"{n} {t}" for n, t in DESCRIPTION.items())), "signatures")
    components = near_duplicate_links(described, texts)
    smallest = described.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("node"))
    found = (
        described.select("doc_id", "n_shingles", "class")
        .join(smallest, "class", "left")
        .join(components, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
    )
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with the columns it came with."""
    drop = spare_name(docs, "copy_of_")
    gone = near_duplicates(docs).where(~F.col("kept")).select(F.col("doc_id").alias(drop)).distinct()
    left = docs.join(gone, docs["doc_id"] == gone[drop], "left_anti")
    first = spare_name(docs, "first_")
    # Rows that repeat the id of a kept document are copies of it.
    once = Window.partitionBy("doc_id").orderBy("text")
    numbered = left.withColumn(first, F.row_number().over(once))
    return numbered.where((F.col(first) == 1) | F.col("doc_id").isNull()).drop(first)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(read_table(spark, folder, "documents"))
