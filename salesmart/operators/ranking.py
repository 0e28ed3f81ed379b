"""Exact global ranks without a single-task window.

A window with no partitioning sorts every row in one task. Here values are first reduced
to one row per distinct value with its count (partial aggregation absorbs values held by
many rows), split into ranges by approximate quantile boundaries, ranked inside each range
in parallel, and shifted by the number of rows in the ranges below. Equal values always
fall in the same range, so ties stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_below(df: DataFrame, measure: str, out: str = "below", ranges: int = 64, rel_err: float = 0.001) -> DataFrame:
    """One row per distinct non-null ``measure`` value: the value, ``rows`` holding it and
    ``out`` = the number of rows of ``df`` whose value is strictly smaller.

    The ``ranges`` boundaries are approximate quantiles of the distinct values, computed in
    the same plan as a scalar subquery; their accuracy only affects how evenly the work
    spreads, never the counts.
    """
    counts = df.where(F.col(measure).isNotNull()).groupBy(F.col(measure).alias("_v")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    probs = [i / ranges for i in range(1, ranges)]
    accuracy = max(100, int(1 / rel_err))
    bounds = counts.select(F.percentile_approx(F.col("_v").cast("double"), probs, accuracy)).scalar()
    value = F.col("_v").cast("double")
    # The value's place among the distinct boundaries: the same for equal values and never
    # smaller for a larger value, which is all the offsets below need.
    rng = F.coalesce(F.array_position(F.sort_array(F.array_union(bounds, F.array(value))), value) - 1, F.lit(0))
    ranged = counts.withColumn("_range", rng.cast("int"))
    per_range = ranged.groupBy("_range").agg(F.sum("rows").alias("_n"))
    offsets = per_range.select(
        F.col("_range").alias("_o_range"),
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    inside = Window.partitionBy("_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("rows").over(inside), F.lit(0)))
    return local.join(F.broadcast(offsets), F.col("_range") == F.col("_o_range"), "inner").select(
        F.col("_v").alias(measure), "rows", (F.col("_offset") + F.col("_local")).alias(out)
    )


def with_totals_before(df: DataFrame, measure: str, tie: str, ranges: int = 64) -> DataFrame:
    """Adds each row's place when ordered by ``measure``, greatest first, and then by ``tie``:
    ``rows_before`` and ``sum_before`` (of the measure) over the rows ahead of it.

    Rows are dealt into ranges of the measure, ordered inside each, and shifted by the totals of
    the ranges ahead. Missing measures aren't allowed.
    """
    value = F.col(measure).cast("double")
    bounds = df.select(F.percentile_approx(value, [i / ranges for i in range(1, ranges)], 1000)).scalar()
    ranged = df.withColumn("_range", -F.array_position(F.sort_array(F.array_union(bounds, F.array(value))), value))
    ahead = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(F.col("_range").alias("_r")).agg(F.count(F.lit(1)).alias("_n"), F.sum(measure).alias("_s")).select(
        "_r", *(F.coalesce(F.sum(c).over(ahead), F.lit(0)).alias(c) for c in ("_n", "_s")))
    inside = Window.partitionBy("_range").orderBy(F.col(measure).desc(), tie).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns({"_before": F.count(F.lit(1)).over(inside), "_sum": F.coalesce(F.sum(measure).over(inside), F.lit(0))})
    return local.join(F.broadcast(totals), F.col("_range") == F.col("_r")).withColumns(
        {"rows_before": F.col("_before") + F.col("_n"), "sum_before": F.col("_sum") + F.col("_s")}
    ).drop("_range", "_r", "_n", "_s", "_before", "_sum")
