"""Join helpers: broadcast a dimension only after checking that it is small.

A broadcast copies the whole side to every executor, so it is only safe for a
side whose size has a proven bound. ``small_dimension`` checks the row count
(reading at most ``max_rows + 1`` rows) and marks the frame for broadcast only
below the bound; above it the frame is returned unmarked and Spark plans a
shuffle join, with adaptive execution free to re-plan it at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables here are bounded by the world's currencies and countries
# (hundreds of rows); anything far beyond that is not a dimension.
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def small_dimension(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when df has at most max_rows rows, else df unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
