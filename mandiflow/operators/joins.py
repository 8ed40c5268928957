"""Join helpers: broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default ceiling on rows for a side that is shipped whole to every executor.
# Lookups and fitted dictionaries hold hundreds of rows; a million narrow rows
# is still a few tens of MB per executor.
BROADCAST_MAX_ROWS = 1_000_000


def row_count_at_most(df: DataFrame, max_rows: int) -> int | None:
    """Count ``df`` if it holds at most ``max_rows`` rows, else None.

    Each partition is counted where it lies; only the counts are moved.
    """
    n = df.count()
    return n if n <= max_rows else None


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it is proven to hold at most ``max_rows`` rows.

    A larger side is returned unmarked, so the planner picks a shuffled join
    (adaptive execution may still broadcast it if its runtime size allows).
    """
    if row_count_at_most(df, max_rows) is not None:
        return F.broadcast(df)
    return df
