"""Approximate nearest neighbours with an inverted multi-index.

Each half of a vector is quantised with a codebook of its own, so ``K`` centroids a half make ``K * K`` cells.  A
query visits cells in the order of the summed distances of their two centroids, found with a heap, until the cells
hold a given share of all vectors.  The entries of the visited cells are reranked by their exact distance.

The codebooks are learned on a bounded sample; every vector is indexed.  Equal vectors are one entry that carries
their smallest ids, as many as a result can need, so a vector repeated any number of times costs one distance.
Index and queries meet in blocks of bounded size.

Defined cases: vectors that are null, empty, all zero, or hold null or non-finite numbers take no part, nor do
those whose length isn't the most common one; ties go to the smaller id; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.tables import read_table, stored

NEIGHBOURS = 10
#: Vectors that the codebooks are learned on, at most.
SAMPLE_ROWS = 20_000
#: Share of the vectors that a query compares itself with.
PROBED = 0.5
#: Vectors that it compares itself with at least, so that small tables are searched whole.
LEAST_PROBED = 1_000
CELL_ROWS = 4
MOST_CENTROIDS = 512
BLOCK_ROWS = 4_000


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """Distinct (``id``, ``v``) of the vectors that take part."""
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0)).distinct()
    usual = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    return rows.where(F.size("v") == (usual["d"] if usual else 0))


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``points`` by k-means."""
    chosen = np.random.default_rng(3).choice(len(points), min(size, len(points)), replace=False)
    centroids = points[chosen]
    for _ in range(rounds):
        nearest = squared_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1)


def visited_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """Cells in the order of ``left[i] + right[j]`` until they hold ``wanted`` entries, by a heap of frontier cells."""
    rows, columns = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    heap, reached, cells, held = [(left[rows[0]] + right[columns[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        if size := sizes[rows[i], columns[j]]:
            cells.append((int(rows[i]), int(columns[j])))
            held += int(size)
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(rows) and b < len(columns) and (a, b) not in reached:
                reached.add((a, b))
                heapq.heappush(heap, (left[rows[a]] + right[columns[b]], a, b))
    return cells


def _nearest_in_block(queries: pd.DataFrame, entries: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each query its ``k`` nearest ids among the entries of the cells it visits."""
    found: list[tuple[int, int, float]] = []
    if len(queries) and len(entries):
        vectors, columns = np.stack(entries["v"].to_numpy()), entries["j"].to_numpy()
        first = np.array([ids[0] for ids in entries["ids"]])
        for query, vector, cells in zip(queries["id"], queries["v"], queries["cells"], strict=True):
            inside = np.flatnonzero(np.isin(columns, cells))
            distances = np.sqrt(((vectors[inside] - np.asarray(vector)) ** 2).sum(axis=1))
            # One more than asked for, as the query itself may be an entry.
            for at in np.lexsort((first[inside], distances))[: k + 1]:
                found += [(query, i, distances[at]) for i in entries["ids"].iat[inside[at]] if i != query][:k]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def _block(column: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")


def _all_blocks(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def search(table: DataFrame, key: str, vector: str, every: int, k: int = NEIGHBOURS, probed: float = PROBED) -> DataFrame:
    """The ``k`` nearest other rows of each row whose id is divisible by ``every``."""
    spark = table.sparkSession
    rows = stored(usable_vectors(table, key, vector), "vectors")
    order = Window.partitionBy("v").orderBy("id")
    entries = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    entries = stored(entries.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")), "entries")
    total = entries.count()
    result = "query_id long, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.array([r["v"] for r in entries.orderBy(F.xxhash64("v")).limit(SAMPLE_ROWS).select("v").collect()])
    half = max(sample.shape[1] // 2, 1)
    size = min(MOST_CENTROIDS, max(1, round(math.sqrt(total / CELL_ROWS))))
    books = codebook(sample[:, :half], size), codebook(sample[:, half:], size)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["v"].to_numpy())
                batch["i"] = squared_distances(vectors[:, :half], books[0]).argmin(axis=1)
                batch["j"] = squared_distances(vectors[:, half:], books[1]).argmin(axis=1)
                yield batch

    index = stored(entries.mapInPandas(place, "v array<double>, ids array<long>, i int, j int"), "index")
    sizes = np.zeros((len(books[0]), len(books[1])), np.int64)
    for row in index.groupBy("i", "j").count().collect():  # at most MOST_CENTROIDS squared cells
        sizes[row["i"], row["j"]] = row["count"]
    wanted = max(math.ceil(probed * total), LEAST_PROBED)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            visits = []
            for query, vector in zip(batch["id"], batch["v"], strict=True):
                v = np.asarray(vector)[None, :]
                sides = squared_distances(v[:, :half], books[0])[0], squared_distances(v[:, half:], books[1])[0]
                by_row: dict[int, list[int]] = {}
                for i, j in visited_cells(*sides, sizes, wanted):
                    by_row.setdefault(i, []).append(j)
                visits += [(query, vector, i, cells) for i, cells in by_row.items()]
            yield pd.DataFrame(visits, columns=["id", "v", "i", "cells"])

    asked = rows.where(F.col("id") % every == 0)
    queries = stored(asked.mapInPandas(visit, "id long, v array<double>, i int, cells array<int>"), "visits")
    # A row of cells and the queries that visit it are dealt to blocks of at most about BLOCK_ROWS each.
    index_blocks = max(1, -(-int(sizes.sum(axis=1).max()) // BLOCK_ROWS))
    query_blocks = max(1, -(-asked.count() // BLOCK_ROWS))
    left = queries.select("*", _block("id", query_blocks).alias("q"), _all_blocks(index_blocks).alias("e"))
    right = index.select("*", _all_blocks(query_blocks).alias("q"), _block("v", index_blocks).alias("e"))
    near = (
        left.groupBy("i", "q", "e")
        .cogroup(right.groupBy("i", "q", "e"))
        .applyInPandas(lambda a, b: _nearest_in_block(a, b, k), result)
    )
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector of the embeddings table."""
    return search(read_table(spark, folder, "embeddings"), "vec_id", "embedding", every=100)
