"""Connected components of a graph given as a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Join each larger neighbour of a node to the smallest id next to the node."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Join each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = down.groupBy("node").agg(F.min("other").alias("least"))
    moved = down.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("node", "least")).where("a != b")


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``) but the smallest of each component.

    ``component`` is the smallest id that can be reached.  Each round writes its links to a shared table; the
    rounds end when the links no longer change, after a number of them that grows with the logarithm of the
    longest path.
    """
    current, before = stored(links.where("a != b").distinct(), "links"), None
    while True:
        mark = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = mark
        current = stored(_small_star(_large_star(current).distinct()).distinct(), "links")
