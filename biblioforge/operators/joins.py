"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_small(large: DataFrame, small: DataFrame, on, how: str = "inner",
               max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Join ``large`` with ``small``, broadcasting ``small`` only if it has at most ``max_broadcast_rows`` rows.

    ``small`` should be materialized (checkpointed or cached) so that the
    count is cheap; above the bound the join is left to the planner
    (sort-merge, with adaptive skew handling).
    """
    if small.count() <= max_broadcast_rows:
        return large.join(F.broadcast(small), on, how)
    return large.join(small, on, how)
