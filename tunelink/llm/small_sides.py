"""Broadcasting the side of a join only when its size allows it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_ROWS = 500_000


def broadcast_if_small(stored: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """Mark a materialized table of narrow rows for broadcasting if it is short; else leave the join to shuffle."""
    return F.broadcast(stored) if stored.limit(most_rows + 1).count() <= most_rows else stored
