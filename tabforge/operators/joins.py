"""Joins whose small side is broadcast only when its size is proven."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven small (counted first)."""
    return F.broadcast(df) if df.count() <= max_rows else df


def join_bounded(big: DataFrame, small: DataFrame, on: Sequence[str],
                 max_rows: int = MAX_BROADCAST_ROWS, how: str = "inner") -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` when it has at most
    ``max_rows`` rows; otherwise a shuffle join, where adaptive execution splits
    skewed partitions."""
    return big.join(bounded_broadcast(small, max_rows), list(on), how)
