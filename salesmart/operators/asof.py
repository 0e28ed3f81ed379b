"""As-of lookups: the latest entry of a history on or before a day."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(rows: DataFrame, history: DataFrame, keys: Sequence[str], day: str, value: str) -> DataFrame:
    """Adds to every row the ``value`` of its keys' latest ``history`` entry up to its ``day``.

    Both tables have the ``keys`` and ``day``; of several entries of a day the greatest value
    counts. Rows without an earlier entry, or with a missing key, get null.

    Days of both tables are stacked, one row for each day and key, and the last value is
    carried forward. So a key's window holds as many rows as there are days, however many rows
    the key has; these are joined to the days afterwards, as in any lookup.
    """
    days = rows.select(*keys, day).distinct().withColumn(value, F.lit(None).cast(history.schema[value].dataType))
    known = reduce(lambda a, b: a & b, (F.col(k).isNotNull() for k in keys))
    stacked = history.select(*keys, day, value).unionByName(days).where(known).groupBy(*keys, day).agg(F.max(value).alias(value))
    so_far = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    carried = stacked.select(
        *(F.col(c).alias(f"_{c}") for c in (*keys, day)), F.last(value, ignorenulls=True).over(so_far).alias(value)
    ).where(F.col(value).isNotNull())
    same = reduce(lambda a, b: a & b, (F.col(c) == F.col(f"_{c}") for c in (*keys, day)))
    return rows.join(carried, same, "left").drop(*(f"_{c}" for c in (*keys, day)))
