"""Best-fit decreasing packing of tokenised documents into sequences of fixed length.

Documents are tokenised once and cut into pieces of at most ``capacity`` tokens.  Best-fit decreasing places the
longest pieces first, each into the open sequence with the least room that still fits it.  Pieces of one length
are alike to that rule, so the packing is decided on the number of pieces of each length: a table with at most
``capacity`` rows, whatever the size of the corpus.  A segment tree over the remaining capacities finds the
tightest open sequence in logarithmic time.  The decision is exact best-fit decreasing over all documents; Spark
then gives each piece its place by its number among the pieces of its length.

Defined cases: a null or empty text is one end token; repeated rows are packed as often as they occur; an empty
table gives an empty result; other columns aren't read.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.tables import numbered_within, read_table, stored
from furrow.llm.words import slices

CAPACITY = 1024
END_TOKEN = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Text that stands for a single token, numbered after the vocabulary, wherever a document holds it.
SPECIAL_TOKEN = "<|endoftext|>"

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=2)
def byte_encoding(ranks: bytes):
    """The byte-level tokenizer, from the content of its rank file."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=merges,
                             special_tokens={SPECIAL_TOKEN: len(merges)})


def piece_bounds(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of a document; only the first can be shorter than ``capacity``."""
    start, size = 0, length % capacity or min(length, capacity)
    while start < length:
        yield start, size
        start, size = start + size, capacity


def piece_batches(
    batches: Iterator[pa.RecordBatch], encoding, capacity: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    """The pieces of batches of (``doc_id``, ``text``); a few hundred texts at once, so that memory doesn't follow the batch."""
    for batch in slices(batches):
        rows: list[tuple] = []
        ids_of: list[np.ndarray] = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = np.array([*encoding.encode(text.as_py() or "", allowed_special="all"), END_TOKEN], dtype="<u4")
            for piece, (start, size) in enumerate(piece_bounds(len(ids), capacity)):
                part = ids[start : start + size]
                rows.append((key, piece, start, size, zlib.crc32(part.tobytes())))
                if with_ids:
                    ids_of.append(part.astype("int32"))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        if with_ids:
            arrays.append(pa.array(ids_of, pa.list_(pa.int32())))
            names.append("ids")
        yield pa.RecordBatch.from_arrays(arrays, names)


def cut_documents(docs: DataFrame, tokenizer_dir: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """One row for each piece of each document, in ``PIECES`` columns and, if asked for, its token ids."""
    with open(os.path.join(tokenizer_dir, RANKS_FILE), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from piece_batches(batches, byte_encoding(ranks.value), capacity, with_ids)

    schema = PIECES + (", ids array<int>" if with_ids else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


class TightestFit:
    """Segment tree over remaining capacities: the least capacity at or above a wanted one that has open bins."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)

    def set(self, room: int, is_open: bool) -> None:
        node = room + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def find(self, wanted: int) -> int | None:
        node = wanted + self.leaves
        if self.open[node]:
            return wanted
        while node > 1:
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                break
            node //= 2
        else:
            return None
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place all pieces by best-fit decreasing, given how many there are of each length.

    Returns runs (length, first, last, sequence, offset): the pieces of this length numbered ``first`` to
    ``last`` go, in order, to the sequences from ``sequence`` on, each at ``offset``.
    """
    tree, runs, sequences = TightestFit(capacity), [], 0
    open_bins: dict[int, list[tuple[int, int]]] = {}  # by room left: (first sequence, how many)

    def put(room: int, first: int, many: int) -> None:
        if room:
            open_bins.setdefault(room, []).append((first, many))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        placed, left = 0, counts[length]
        while left:
            room = tree.find(length)
            if room is None:
                room, first, many = capacity, sequences, -(-left // (capacity // length))
                sequences += many
            else:
                first, many = open_bins[room].pop()
                if not open_bins[room]:
                    tree.set(room, False)
            # Once a sequence has taken a piece it is the tightest for the next one of this length, while that fits.
            fits = room // length
            full = min(many, left // fits)
            partly = left - full * fits if full < many else 0
            for some, pieces in ((full, fits), (min(partly, 1), partly)):
                if some:
                    for k in range(pieces):
                        runs.append((length, placed, placed + some - 1, first, capacity - room + k * length))
                        placed += some
                    put(room - pieces * length, first, some)
                    first, many, left = first + some, many - some, left - some * pieces
            if many:
                put(room, first, many)
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with a ``length`` column."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = best_fit_runs(counts, capacity)
    steps: dict[int, list[tuple]] = {}
    for length, first, _, sequence, offset in runs:
        steps.setdefault(length, []).append((first, sequence, offset))
    spark = pieces.sparkSession
    table = spark.createDataFrame(
        [(length, sorted(found)) for length, found in steps.items()],
        "length long, runs_ array<struct<first: long, sequence: long, offset: long>>",
    )
    numbered = numbered_within(pieces, ["length"], "number_", sum(counts.values()))
    run = F.element_at(F.filter("runs_", lambda r: r["first"] <= F.col("number_")), -1)
    return (
        numbered.join(F.broadcast(table), "length")  # at most one row for each length up to the capacity
        .withColumn("run_", run)
        .withColumn("sequence_id", F.col("run_.sequence") + F.col("number_") - F.col("run_.first"))
        .withColumn("offset", F.col("run_.offset"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY, with_ids: bool = False
) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``); see the module for the method and the columns."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_pieces(stored(cut_documents(docs, folder, capacity, with_ids), "pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table packed into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
