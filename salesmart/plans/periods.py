"""Date labels that name the daily report outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesmart.functions.expressions import period_labels
from salesmart.sources.tables import Tables


def report_period_labels(t: Tables) -> DataFrame:
    """Every calendar date with its week and the labels used to name report outputs:
    'March 5, 2026', '03.March' and '3.5.26'."""
    return t.calendar.select("date", "week", *[c.alias(n) for n, c in period_labels("date").items()])


# Reference SQL (DuckDB) for the labels.
REPORT_PERIOD_LABELS_SQL = """
SELECT date, week,
       strftime(date, '%B') || ' ' || CAST(dayofmonth(date) AS VARCHAR) || ', ' || strftime(date, '%Y') AS long_label,
       strftime(date, '%m') || '.' || strftime(date, '%B') AS month_folder,
       CAST(month(date) AS VARCHAR) || '.' || CAST(dayofmonth(date) AS VARCHAR) || '.' || strftime(date, '%y') AS short_label
FROM calendar"""
