"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole word FG or BO: not preceded or followed by a word character (letters, digits and
# underscore, so 'WH_FG' holds no whole-word FG).
STOCK_CONDITION_PATTERN = r"(?<![A-Za-z0-9_])(FG|BO)(?![A-Za-z0-9_])"

# Weekly coverage patterns written with an ampersand in the customer master list.
WEEKLY_PATTERN_LABELS = {"WK1_WK3": "W1&W3", "WK2_WK4": "W2&W4"}


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_not(c: str | Column, value) -> Column:
    """``c`` differs from ``value``; a missing ``c`` counts as different (kept by filters)."""
    return ~col_(c).eqNullSafe(F.lit(value))


def is_blank(c: str | Column) -> Column:
    """Missing, empty, or holding only whitespace (spaces, tabs, line breaks)."""
    return ~F.coalesce(col_(c), F.lit("")).rlike(r"\S")


def document_key(document: str | Column, product: str | Column) -> Column:
    """Document number and product code joined by an underscore; null when either is null.

    The correction log stores its keys already joined this way, so keys are compared as
    whole text.
    """
    return F.concat(col_(document), F.lit("_"), col_(product))


def with_vat(amount: str | Column, factor: Decimal) -> Column:
    """Amount with VAT added; a missing amount counts as 0."""
    return F.coalesce(col_(amount), F.lit(Decimal(0))) * F.lit(factor)


def stock_condition(facility: str | Column) -> Column:
    """Warehouse name to stock condition: 'FG' (good), 'BO' (bad) or null.

    Every 'Virtual' reads as 'FG' first; then the leftmost whole-word, case-sensitive FG or
    BO decides, so 'Virtual BO' is good stock and 'BO Virtual' is bad stock.
    """
    normalized = F.replace(col_(facility), F.lit("Virtual"), F.lit("FG"))
    return F.nullif(F.regexp_extract(normalized, STOCK_CONDITION_PATTERN, 1), F.lit(""))


def strip_legacy(code: str | Column, marker: str | None) -> Column:
    """Remove every occurrence of the legacy marker from a product code."""
    if marker is None:
        return col_(code)
    return F.replace(col_(code), F.lit(marker), F.lit(""))


def route_fields(route_code: str | Column) -> dict[str, Column]:
    """Route code 'ROUTE_DAY_PATTERN...' to coverage day, weekly coverage and frequency.

    The day is the second '_'-separated part and the pattern the rest joined again with
    '_', each '' when absent. 'WK1_WK3' and 'WK2_WK4' read 'W1&W3' and 'W2&W4'. The
    frequency is 'F4' for a weekly pattern, 'F2' for any other week pattern, else ''.
    A missing code gives nulls.
    """
    code = col_(route_code)
    day = F.regexp_extract(code, r"(?s)^[^_]*_([^_]*)", 1)
    rest = F.regexp_extract(code, r"(?s)^[^_]*_[^_]*_(.*)$", 1)
    weekly = rest
    for raw, label in WEEKLY_PATTERN_LABELS.items():
        weekly = F.when(rest == raw, F.lit(label)).otherwise(weekly)
    freq = (
        F.when(code.isNull(), F.lit(None).cast("string"))
        .when(weekly.contains("WKLY"), F.lit("F4"))
        .when(weekly.contains("WK") | weekly.contains("&"), F.lit("F2"))
        .otherwise(F.lit(""))
    )
    return {"coverage_day": day, "weekly_coverage": weekly, "freq": freq}


def case_volume(value: str | Column, case_price: str | Column) -> Column:
    """Value in cases: value over case price as double; 0 when the price is missing or 0."""
    price = col_(case_price)
    return (
        F.when(price.isNull() | (price == 0), F.lit(0.0))
        .otherwise(col_(value).cast("double") / price.cast("double"))
    )


def returned_quantity(quantity: str | Column) -> Column:
    """Returned quantity with a forced negative sign."""
    return -F.abs(col_(quantity))


def parse_mdy(text: str | Column) -> Column:
    """Month/day/year text, padded or not, to a date; unreadable text gives null."""
    return F.try_to_date(col_(text), "M/d/yyyy")


def parse_dotted(text: str | Column) -> Column:
    """Short dates as in file names, '3.5.26' for March 5, 2026; unreadable text gives null."""
    return F.try_to_date(col_(text), "M.d.yy")


def written_date(moment: str | Column) -> Column:
    """The date of a timestamp as the export wrote it, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(moment)) / 86_400_000_000).cast("int"))


def month_start(date: str | Column) -> Column:
    return F.trunc(col_(date), "month")


def period_labels(date: str | Column) -> dict[str, Column]:
    """Labels naming a report date: 'March 5, 2026', '03.March' and '3.5.26'."""
    d = col_(date)
    return {
        "long_label": F.date_format(d, "MMMM d, yyyy"),
        "month_folder": F.date_format(d, "MM.MMMM"),
        "short_label": F.date_format(d, "M.d.yy"),
    }
