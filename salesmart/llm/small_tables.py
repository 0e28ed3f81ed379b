"""Joins with tables that are small unless their keys are many."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 50_000


def join_small(rows: DataFrame, table: DataFrame, on: Column) -> DataFrame:
    """An inner join that keeps ``rows`` in place while ``table`` is small.

    ``table`` should be checkpointed: its rows are counted. Up to BROADCAST_ROWS it is sent
    to every executor, beyond that both sides are shuffled like in any join.
    """
    return rows.join(F.broadcast(table) if table.count() <= BROADCAST_ROWS else table, on)
