"""Joins against fitted lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000


def measure(table: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """``table`` persisted, and whether it has at most ``max_rows`` rows."""
    table = table.persist(StorageLevel.MEMORY_AND_DISK)
    return table, table.count() <= max_rows


def sized_broadcast(table: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``table`` persisted and hinted for broadcast when it has at most ``max_rows`` rows.

    Fitted lookups (one row per level or level pair) are usually tiny, but
    their size follows the data's cardinality, so it is measured before the
    hint is given.  Beyond the bound the join falls back to a shuffle join
    chosen by the optimizer.
    """
    table = table.persist(StorageLevel.MEMORY_AND_DISK)
    rows = table.count()
    return F.broadcast(table) if rows <= max_rows else table


def lookup_join(
    left: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    return left.join(sized_broadcast(table, max_rows), on, how)
