"""Broadcast of lookup tables behind a row-count check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (rows) that is shipped whole to every task.
LOOKUP_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when the table has at most ``max_rows`` rows.

    Larger tables are returned unhinted, so Spark plans a shuffle join (with
    AQE's skew handling) instead of shipping them to every task.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
