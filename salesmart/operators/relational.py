"""Relational building blocks: keyed exclusion, lookups, conditional pivots, de-duplication.

None of them collects rows or forces a join strategy: lookups join as plain equi-joins and
Spark picks a broadcast when the planned or (with adaptive execution) measured size of a
side is below ``spark.sql.autoBroadcastJoinThreshold``, a sort-merge join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.expressions import col_


def exclude_keys(df: DataFrame, key: Column, keys: DataFrame, keys_col: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not among the non-null ``keys[keys_col]``.

    An anti-join: a listed key removes every matching row, a key listed twice removes
    nothing more, and a row whose key is null is never removed.
    """
    listed = keys.select(F.col(keys_col).alias("_listed_key")).where(F.col("_listed_key").isNotNull())
    return df.join(listed, key == F.col("_listed_key"), "left_anti")


def lookup_in_order(df: DataFrame, lookup: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """``df`` left-joined to every ``lookup`` row of equal ``key`` and dealt out by ``order``.

    ``order`` contains ``key``; missing keys match each other. Rows go to their place in the order
    before they are joined, so a sort by ``order`` that follows needn't move them again. The lookup
    rows travel once per place, not once per row of ``df``.
    """
    fields = [F.col(f"`{c}`") for c in lookup.columns if c != key]
    found = lookup.groupBy(F.col(key).alias("_key")).agg(F.collect_list(F.struct(*fields)).alias("_found"))
    places = df.select(*order).distinct().join(found, F.col(key).eqNullSafe(F.col("_key")), "inner").drop("_key")
    stacked = df.withColumn("_row", F.lit(True)).unionByName(places, allowMissingColumns=True)
    placed = stacked.repartitionByRange(*[F.col(c).asc_nulls_last() for c in order])
    shared = F.first("_found", ignorenulls=True).over(Window.partitionBy(*order))
    return placed.withColumn("_found", shared).where("_row").select(*df.columns, F.inline_outer("_found"))


def conditional_sums(
    df: DataFrame,
    keys: Sequence[str],
    pivot: str | Column,
    cells: dict[str, object],
    value: str | Column,
) -> DataFrame:
    """One row per ``keys``: for each ``name: pivot value`` of ``cells``, the sum of ``value``
    over the rows with that pivot value, 0 when there are none.

    A single aggregation (one shuffle, with map-side partial sums), unlike ``pivot``,
    which adds a job to find the pivot values.
    """
    p, v = col_(pivot), col_(value)
    zero = F.lit(0).cast(df.select(v).schema.fields[0].dataType)
    aggs = [F.sum(F.when(p == F.lit(lit_), v).otherwise(zero)).alias(name) for name, lit_ in cells.items()]
    return df.groupBy(*keys).agg(*aggs)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (ascending, missing values last).

    Give a total order for a stable pick. Written as a ``min_by`` aggregation rather than a
    ranking window, so partial aggregation runs before the shuffle and a key holding a
    large share of the rows never lands whole in one task. Column order is kept.
    """
    rest = [c for c in df.columns if c not in keys]
    value = F.struct(*[F.col(f"`{c}`") for c in rest])
    rank = F.struct(*[x for i, c in enumerate(order) for x in (c.isNull().alias(f"n{i}"), c.alias(f"v{i}"))])
    first = df.groupBy(*keys).agg(F.min_by(value, rank).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.`{c}`").alias(c) for c in rest]).select(*df.columns)


def column_counts(df: DataFrame, counts: dict[str, Column], name_col: str, value_col: str) -> DataFrame:
    """One aggregate per column, returned as rows (column name, count) in the given order."""
    wide = df.agg(*[c.cast("bigint").alias(n) for n, c in counts.items()])
    return wide.unpivot([], list(counts), name_col, value_col)


def non_null_counts(df: DataFrame, name_col: str = "column_name", value_col: str = "non_null") -> DataFrame:
    """Rows holding each column's number of non-null values."""
    return column_counts(df, {c: F.count(F.col(f"`{c}`")) for c in df.columns}, name_col, value_col)


def filled_counts(df: DataFrame, name_col: str = "column_name", value_col: str = "filled") -> DataFrame:
    """Rows holding each column's number of cells that are neither null nor ''."""
    counts = {
        c: F.count_if(F.col(f"`{c}`").isNotNull() & (F.col(f"`{c}`").cast("string") != F.lit("")))
        for c in df.columns
    }
    return column_counts(df, counts, name_col, value_col)
