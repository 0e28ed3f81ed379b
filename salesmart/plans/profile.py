"""Profiles of the raw exports, column by column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.expressions import written_date
from salesmart.schemas import INVOICE_LINES, ORDER_LINES, RETURN_LINES
from salesmart.sources.tables import Tables

EXPORTS = {"invoice_lines": INVOICE_LINES, "return_lines": RETURN_LINES, "order_lines": ORDER_LINES}


def column_profile(rows: DataFrame, source: str) -> DataFrame:
    """Rows, filled values and different values per export date and column of one export.

    Each cell becomes a row of column and value, and equal ones are counted before they are
    sorted out by column. So all columns are done in one pass, and no task has to hold a
    column's different values.
    """
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in rows.columns))
    values = rows.select(written_date("exported_at").alias("export_date"), F.inline(cells)).groupBy("export_date", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    filled = F.coalesce(F.col("value").rlike(r"\S"), F.lit(False))
    return values.groupBy("export_date", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(filled, F.col("n")).otherwise(0)).alias("filled"), F.count_if(filled).alias("distinct_values")
    ).select(F.lit(source).alias("source"), "*")


def export_column_profile(t: Tables) -> DataFrame:
    """How full every column of the three exports is on each export date, beside its share on the
    date before. A drop tells of a half-empty or wrongly keyed export."""
    profiles = reduce(DataFrame.unionByName, (column_profile(t[name].select(*schema.names), name) for name, schema in EXPORTS.items()))
    shares = profiles.withColumn("filled_share", F.col("filled") / F.col("row_count"))
    dates = Window.partitionBy("source", "column_name").orderBy("export_date")
    return shares.withColumn("previous_share", F.lag("filled_share").over(dates))


def _profile_sql(source: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(f"""
SELECT '{source}' AS source, CAST(exported_at AS DATE) AS export_date, '{c}' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE regexp_matches(CAST({c} AS VARCHAR), '[^ \\t\\n\\r\\f\\v]')) AS filled,
       COUNT(DISTINCT {c}) FILTER (WHERE regexp_matches(CAST({c} AS VARCHAR), '[^ \\t\\n\\r\\f\\v]')) AS distinct_values
FROM {source} GROUP BY ALL""" for c in columns)


EXPORT_COLUMN_PROFILE_SQL = f"""
SELECT *, filled / row_count AS filled_share,
       LAG(filled / row_count) OVER (PARTITION BY source, column_name ORDER BY export_date) AS previous_share
FROM ({" UNION ALL ".join(_profile_sql(name, schema.names) for name, schema in EXPORTS.items())})"""
