"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    Above the limit the join is left to the planner (a shuffle join, which
    adaptive execution may still turn into a broadcast from measured sizes).
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
