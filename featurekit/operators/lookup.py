"""Joins against small lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when the lookup proves to hold at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger lookup is returned
    unhinted, so the planner (and adaptive execution at run time) keeps a
    shuffled join for it.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
