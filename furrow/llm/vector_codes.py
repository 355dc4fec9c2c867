"""Short codes for vectors: each part of a vector becomes the number of the nearest entry in that part's codebook.

The codebooks are learned by rounds of assignment and averaging over all vectors.  A row keeps, for each part, a
lower bound of the distance to every entry but its own, and the round in which the bound was measured (its stamp).
All earlier codebooks are retained.  So a later round can subtract from the bound how far entries have really moved
since its stamp, the norm of the sum of their moves, which is never more than the sum of the norms.  Only where the own
entry might no longer be the nearest are all entries measured again.

All distances are whole numbers and exact while the scaled components stay below 2**23.  Sums of an entry's parts are
built within each task and then added up by Spark; only codebooks reach the driver.

Defined cases: vectors that are null or empty, hold null or non-finite numbers, or have an unusual length get no code;
repeated rows get equal codes; with fewer vectors than entries the codebooks are smaller; a last part that would be
shorter is filled with zeros; an empty table gives an empty result and empty codebooks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.tables import read_table, stored
from furrow.llm.whole_vectors import matrix, whole_vectors

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
BATCH_ROWS = 4_000


def split(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as (row, part, position), the last part filled with zeros."""
    width = -(-vectors.shape[1] // parts)
    filled = np.zeros((len(vectors), parts * width))
    filled[:, : vectors.shape[1]] = vectors
    return filled.reshape(len(vectors), parts, width)


def net_moves(history: list[np.ndarray], part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each stamp the entry that has moved furthest since, its way, and the way of the next one."""
    moved = np.stack([np.sqrt(((history[-1][part] - old[part]) ** 2).sum(axis=1)) for old in history])
    furthest = moved.argmax(axis=1)
    most = moved.max(axis=1)
    moved[np.arange(len(moved)), furthest] = 0.0
    return furthest, most, moved.max(axis=1)


def reassign(points: np.ndarray, own: np.ndarray, bound: np.ndarray, stamp: np.ndarray, history: list[np.ndarray],
             part: int) -> np.ndarray:
    """Update ``own``, ``bound`` and ``stamp`` of one part in place; return the squared distances to the own entries."""
    book, now = history[-1][part], len(history) - 1
    furthest, most, next_most = net_moves(history, part)
    distance = ((points - book[own]) ** 2).sum(axis=1)
    others = bound - np.where(furthest[stamp] == own, next_most[stamp], most[stamp])
    # A margin far above the rounding of the square roots; a tie is always measured again.
    open_rows = np.flatnonzero(~(np.sqrt(distance) < others - 1e-6 * (1 + bound)))
    if len(open_rows):
        near = points[open_rows]
        squared = (near**2).sum(axis=1)[:, None] - 2 * near @ book.T + (book**2).sum(axis=1)
        nearest = squared.argmin(axis=1)  # ties: the lower number
        rows = np.arange(len(near))
        own[open_rows], distance[open_rows] = nearest, squared[rows, nearest]
        squared[rows, nearest] = np.inf
        bound[open_rows], stamp[open_rows] = np.sqrt(squared.min(axis=1)), now
    return distance


def _assign(rows: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """The rows with their codes, bounds and stamps under the last codebook, and their squared distance to it."""
    parts = len(history[-1])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(start, BATCH_ROWS)
                points = split(matrix(batch.column("v")), parts)
                own, bound, stamp = (matrix(batch.column(c)).copy() for c in ("own", "bound", "stamp"))
                error = np.zeros(len(points))
                for p in range(parts):
                    error += reassign(points[:, p], own[:, p], bound[:, p], stamp[:, p], history, p)
                state = [pa.array(list(x), pa.list_(t)) for x, t in
                         ((own, pa.int32()), (bound, pa.float64()), (stamp, pa.int32()))]
                columns = [batch.column("id"), batch.column("v"), batch.column("kept"), *state,
                           pa.array(error.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:6], "error"])

    rows = rows.select("id", "v", "kept", "own", "bound", "stamp")
    kept = rows.schema["kept"].dataType.simpleString()
    return rows.mapInArrow(assign, f"id long, v array<long>, kept {kept}, own array<int>, bound array<double>, "
                                   "stamp array<int>, error long")


def _averages(rows: DataFrame, book: np.ndarray) -> np.ndarray:
    """The codebook with each used entry moved to the rounded-down mean of its parts."""
    parts, entries, width = book.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            if batch.num_rows:
                points = split(matrix(batch.column("v")), parts).astype(np.int64)
                slots = matrix(batch.column("own")) + np.arange(parts) * entries
                np.add.at(sums, slots.ravel(), points.reshape(-1, width))
                counts += np.bincount(slots.ravel(), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["slot", "n", "s"]
        )

    sums = rows.select("v", "own").mapInArrow(add_up, "slot long, n long, s array<long>").groupBy("slot")
    totals = sums.agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("s")[k]) for k in range(width)]).alias("s"))
    moved = book.reshape(-1, width).copy()
    for row in totals.collect():  # one row an entry
        moved[row["slot"]] = [s // row["n"] for s in row["s"]]
    return moved.reshape(book.shape)


def compress(table: DataFrame, key: str, vector: str, keep: Sequence[str] = (), parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """(``id``, ``kept``, ``code``, ``error``) of every vector, and the codebooks as (part, entry, position).

    ``code`` holds the entry numbers in part order, ``error`` the squared distance between vector and code, summed
    over the parts.  The first codebooks are the parts of the vectors with the smallest ids.
    """
    rows = stored(whole_vectors(table, key, vector, scale, keep), "whole-vectors")
    first = rows.select("id", "v").orderBy("id", "v").limit(entries).collect()
    if not first:
        return rows.select("id", "kept", F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error")), \
            np.zeros((parts, 0, 0))
    history = [split(np.array([r["v"] for r in first], float), parts).transpose(1, 0, 2)]
    # No bound is known yet, so the first round measures every entry.
    start = {"own": F.lit(0), "bound": F.lit(0.0), "stamp": F.lit(0)}
    rows = rows.select("*", *[F.array_repeat(value, parts).alias(name) for name, value in start.items()])
    for _ in range(rounds):
        rows = stored(_assign(rows, history), "vector-codes")
        history.append(_averages(rows, history[-1]))
    return _assign(rows, history).select("id", "kept", F.col("own").alias("code"), "error"), history[-1]


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the embeddings table, their errors in total for each label, and a digest of the codebooks."""
    codes, books = compress(read_table(spark, folder, "embeddings"), "vec_id", "embedding", keep=["label"])
    codes = stored(codes.select("id", "kept.label", "code", "error"), "codes")
    digest = sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("code", lambda x: F.lower(F.lpad(F.hex(x), 2, "0")))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").alias("vec_id"), F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
