"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def small_side(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a table of a few numbers a row for broadcasting if it has at most ``most`` rows; else leave it to a shuffle."""
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows
