"""Broadcast a join side only when its size is known to be small.

Spark's own broadcast decision relies on size estimates, which for
compressed Parquet or derived tables can be far off. Here the side is
counted first (a cheap job on a small table) and only hinted for broadcast
when it holds at most ``max_rows`` rows; above that the join is left to a
shuffle join, which adaptive execution may still convert at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup may hold and still be copied to every executor.
DEFAULT_MAX_ROWS = 200_000


def broadcast_if_small(side: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``side`` with a broadcast hint when it has at most ``max_rows`` rows, else unchanged."""
    n = side.limit(max_rows + 1).count()
    return F.broadcast(side) if n <= max_rows else side
