"""Declared schemas of the exports and lookups.

Codes are text from ingestion on: a code that looks numeric stays a string, so it joins
its text twin in every lookup. Money and quantities are decimal(18,4).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
# Money after VAT or summation, as published in the reports.
REPORT_MONEY = T.DecimalType(38, 6)
SUMMED_MONEY = T.DecimalType(38, 4)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, D, L, TS = T.StringType(), T.DateType(), T.LongType(), T.TimestampType()

INVOICE_LINES = _schema(
    ("invoice_date", D), ("invoice_no", S), ("order_no", S), ("customer_code", S),
    ("customer_name", S), ("employee_id", S), ("product_code", S), ("item_code", S),
    ("description", S), ("uom", S), ("quantity", MONEY), ("amount", MONEY),
    ("item_type", S), ("exported_at", TS), ("source_file", S), ("source_row", L),
)

RETURN_LINES = _schema(
    ("return_date", D), ("return_no", S), ("customer_code", S), ("customer_name", S),
    ("employee_id", S), ("product_code", S), ("description", S), ("facility", S),
    ("uom", S), ("quantity", MONEY), ("amount", MONEY), ("return_type", S),
    ("exported_at", TS), ("source_file", S), ("source_row", L),
)

ORDER_LINES = _schema(
    ("order_date", D), ("order_no", S), ("customer_code", S), ("product_code", S),
    ("description", S), ("amount", MONEY), ("status", S), ("exported_at", TS),
    ("source_file", S), ("source_row", L),
)

CUSTOMERS = _schema(
    ("customer_code", S), ("customer_name", S), ("classification", S), ("key_account", S),
    ("rep_id", S), ("rep_name", S), ("branch", S), ("barangay", S), ("city", S),
    ("province", S), ("rtm_model", S), ("status", S), ("retail_environment", S),
    ("created_date", S), ("source_row", L),
)

ROUTES = _schema(("customer_code", S), ("route_code", S))

PRICES = _schema(
    ("product_code", S), ("description", S), ("uom", S), ("price", MONEY),
    ("customer_class", S), ("customer_channel", S),
)

CATEGORIES = _schema(
    ("product_code", S), ("description", S), ("category", S), ("brand", S),
    ("maintained_by", S),
)

SUPERVISORS = _schema(("rep_id", S), ("supervisor", S))

ACCOUNT_GROUPS = _schema(("source_row", L), ("classification", S), ("account_group", S))

CALENDAR = _schema(("date", D), ("week", S))

CORRECTIONS = _schema(
    ("invoice_key", S), ("return_key", S), ("clerk", S), ("logged_at", TS), ("reason", S),
    ("flag", S), ("source_file", S), ("source_row", L),
)

RECEIPTS = _schema(
    ("document_no", S), ("status", S), ("confirmed_date", D), ("supplier_ref", S),
    ("source_file", S),
)

TABLES: dict[str, T.StructType] = {
    "invoice_lines": INVOICE_LINES,
    "return_lines": RETURN_LINES,
    "order_lines": ORDER_LINES,
    "customers": CUSTOMERS,
    "routes": ROUTES,
    "prices": PRICES,
    "categories": CATEGORIES,
    "supervisors": SUPERVISORS,
    "account_groups": ACCOUNT_GROUPS,
    "calendar": CALENDAR,
    "corrections": CORRECTIONS,
    "receipts": RECEIPTS,
}
