"""Helpers for intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most rows of a narrow table, or values in its arrays, that are sent to every executor.
BROADCAST_ROWS = 100_000


def shared_if_small(table: DataFrame, values: Column | None = None) -> DataFrame:
    """Hint a broadcast of a checkpointed narrow table once its rows are counted and few.

    ``values`` says how many values a row holds, if it has arrays.  A larger table is returned as it is
    and joined by a shuffle.
    """
    held = table.count() if values is None else table.agg(F.sum(values)).first()[0] or 0
    return F.broadcast(table) if held <= BROADCAST_ROWS else table
