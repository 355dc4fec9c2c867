"""Hard negatives: rows of another label that score nearly as high against an anchor as its best rows of its own label.

Scores are inner products.  Searching all rows for high products uses their lengths and single coordinates.  Rows are
dealt to blocks; in each block they are sorted by length into buckets, and every bucket holds one sorted list for each
coordinate of its vectors, scaled to length one.  To reach a wanted score with vectors of a bucket's length, an anchor
needs a certain cosine.  That cosine confines each coordinate of the row to a range.  The ranges of the anchor's largest
coordinates are looked up in the sorted lists, and only rows found in all of them are multiplied out.

The wanted score rises while a block is searched: it is the lowest score that could still enter a result.  Each block
returns its own best rows, of which Spark ranks a bounded number for each anchor.

Defined cases: rows with a null id, label or vector, with an empty vector or with null or non-finite numbers take no
part, nor do vectors of an unusual length; equal scores are ranked by the smaller id; equal vectors are ordinary ties;
repeated rows count once; an anchor without rows of its own label has no positives and gives no rows; positives that
score below zero have no negatives in range; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.tables import stored
from furrow.llm.whole_vectors import whole_vectors

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: Negatives score between these shares, in percent, of what the positive scores.
LOWEST, HIGHEST = 50, 95
BLOCK_ROWS = 4_000
BUCKET_ROWS = 500
FOCUS = 4


class Bucket:
    """Rows of similar length with a sorted list for each coordinate."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray, rows: np.ndarray):
        self.vectors, self.rows, self.length = vectors, rows, lengths.max()
        unit = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = unit.argsort(axis=0, kind="stable").T
        self.values = np.take_along_axis(unit, self.order.T, axis=0).T

    def feasible(self, anchor: np.ndarray, length: float, least: float) -> np.ndarray | None:
        """Rows whose product with ``anchor`` may reach ``least``; None if no row of this length can."""
        if least <= 0 or not np.isfinite(least):
            return np.arange(len(self.rows)) if least <= 0 else None
        reach = length * self.length
        if reach < least * (1 - 1e-9):
            return None
        # With unit vectors at the angles a and b to an axis, the angle between them is at least |a - b|.
        widest = np.arccos(min(1.0, least / reach)) + 1e-6
        hits = np.zeros(len(self.rows), np.uint8)
        focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
        for f in focus:
            angle = np.arccos(np.clip(anchor[f] / length, -1, 1))
            low, high = np.cos(min(np.pi, angle + widest)), np.cos(max(0.0, angle - widest))
            start, end = np.searchsorted(self.values[f], [low - 1e-9, high + 1e-9])
            hits[self.order[f, start:end]] += 1
        return np.flatnonzero(hits == len(focus))


def buckets(vectors: np.ndarray) -> list[Bucket]:
    """The rows in buckets, the longest vectors first."""
    lengths = np.sqrt((vectors**2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    cuts = [order[s : s + BUCKET_ROWS] for s in range(0, len(order), BUCKET_ROWS)]
    return [Bucket(vectors[rows], lengths[rows], rows) for rows in cuts]


def scored(index: list[Bucket], anchor: np.ndarray, wanted: Callable[[], float]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, scores) of each bucket that can reach the wanted score, which may rise from bucket to bucket."""
    length = float(np.sqrt((anchor**2).sum()))
    for bucket in index:
        found = bucket.feasible(anchor, length, wanted())
        if found is None:  # the buckets that follow are shorter still
            return
        if len(found):
            yield bucket.rows[found], bucket.vectors[found] @ anchor


class Best:
    """The ``k`` best of the rows offered so far, ties to the smaller id."""

    def __init__(self, k: int, least: float = -np.inf, most: float = np.inf):
        self.k, self.least, self.most = k, least if least <= most else np.inf, most
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.least) & (scores <= self.most)
        if fits.any():
            scores, ids = np.concatenate((self.scores, scores[fits])), np.concatenate((self.ids, ids[fits]))
            best = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[best], ids[best]
            if len(best) == self.k:  # an equal score may still win by its id
                self.least = max(self.least, self.scores[-1])


def _positives_in_block(anchors: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    found = []
    if len(anchors) and len(rows):
        ids, index = rows["id"].to_numpy(), buckets(np.stack(rows["v"].to_numpy()).astype(float))
        for anchor, vector in zip(anchors["id"], anchors["v"], strict=True):
            best = Best(k)
            for places, scores in scored(index, np.asarray(vector, float), lambda b=best: b.least):
                other = ids[places] != anchor
                best.offer(scores[other], ids[places][other])
            found += [(anchor, i, int(s)) for i, s in zip(best.ids, best.scores, strict=True)]
    return pd.DataFrame(found, columns=["anchor", "other", "score"])


def _negatives_in_block(anchors: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    found = []
    if len(anchors) and len(rows):
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        index = buckets(np.stack(rows["v"].to_numpy()).astype(float))
        for anchor, label, vector, levels in zip(*(anchors[c] for c in ("id", "label", "v", "levels")), strict=True):
            # Scores are whole numbers, so the range of each level is one too.
            best = [Best(k, -(-LOWEST * s // 100), HIGHEST * s // 100) for s in map(int, levels)]
            for places, scores in scored(index, np.asarray(vector, float), lambda b=best: min(x.least for x in b)):
                other = labels[places] != label
                for one in best:
                    one.offer(scores[other], ids[places][other])
            for level, one in zip(levels, best, strict=True):
                found += [(anchor, level, i, int(s)) for i, s in zip(one.ids, one.scores, strict=True)]
    return pd.DataFrame(found, columns=["anchor", "level", "other", "score"])


def _dealt(anchors: DataFrame, rows: DataFrame, sizes: DataFrame, by: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both sides with block numbers ``q`` and ``e``: every anchor meets every row of its group once.

    ``sizes`` gives the number of ``anchors`` and ``rows`` of each group ``by``; blocks hold about BLOCK_ROWS of them.
    """

    def blocks(n: str) -> Column:
        return F.greatest(F.ceil(F.col(n) / BLOCK_ROWS), F.lit(1)).cast("int")

    def numbers(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n - 1))

    sizes = sizes.select(*by, blocks("anchors").alias("qs"), blocks("rows").alias("es"))
    own = F.xxhash64("id")
    left = (anchors.join(sizes, by) if by else anchors.crossJoin(sizes)).withColumn("q", F.pmod(own, "qs").cast("int"))
    right = (rows.join(sizes, by) if by else rows.crossJoin(sizes)).withColumn("e", F.pmod(own, "es").cast("int"))
    left, right = left.withColumn("e", numbers(F.col("es"))), right.withColumn("q", numbers(F.col("qs")))
    # Both come from one table; renaming gives one side columns of its own.
    return left.drop("qs", "es"), right.drop("qs", "es").toDF(*right.drop("qs", "es").columns)


def hard_negatives(table: DataFrame, key: str, vector: str, label: str, every: int, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, scale: int = SCALE) -> DataFrame:
    """Positives and hard negatives of the anchors, the rows whose id is divisible by ``every``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.
    """
    rows = whole_vectors(table.where(F.col(label).isNotNull()), key, vector, scale, keep=[label])
    rows = stored(rows.select("id", F.col("kept")[label].alias("label"), "v").distinct(), "labelled-vectors")
    is_anchor = F.col("id") % every == 0
    anchors = rows.where(is_anchor)
    count = [F.count_if(is_anchor).alias("anchors"), F.count(F.lit(1)).alias("rows")]
    left, right = _dealt(anchors, rows, rows.groupBy("label").agg(*count), ["label"])
    keys = ["label", "q", "e"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        lambda a, b: _positives_in_block(a, b, positives), "anchor long, other long, score long")
    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "other")
    chosen = found.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    chosen = stored(chosen, "positives")
    levels = chosen.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("levels"))
    asked = stored(anchors.join(levels, "id"), "anchors")
    left, right = _dealt(asked, rows, rows.agg(*count), [])
    keys = ["q", "e"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        lambda a, b: _negatives_in_block(a, b, negatives), "anchor long, level long, other long, score long")
    best = Window.partitionBy("anchor", "level").orderBy(F.desc("score"), "other")
    near = near.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    pairs = chosen.select("anchor", F.col("other").alias("positive_id"), F.col("score").alias("level"))
    return pairs.join(near, ["anchor", "level"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"),
        F.col("level").alias("positive_score"), F.col("score").alias("negative_score"),
    )
