"""Join helpers that keep a broadcast behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may hold to be broadcast when its size is only known at run time.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small; otherwise leave it to a shuffle join.

    Used for sides derived from hand-made inputs (curated lists) that are joined
    against large tables: the count is one cheap job, and it keeps the large
    side from shuffling when the small side allows a hash join.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
