"""Net sell-out: quantities moved to customers, from the raw exports.

Non-tax invoice lines count by the distributor's own item code; returns other than
customer returns count with a forced negative sign. No correction, calendar or code
stripping applies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.config import DEFAULT_SETTINGS, ReportSettings
from salesmart.functions.expressions import is_not, returned_quantity
from salesmart.sources.tables import Tables

SELLOUT_COLUMNS = (
    "document_number", "transaction_date", "employee_id", "customer_code", "customer_name",
    "product_code", "description", "uom", "quantity",
)
PREVIEW_ORDER = (
    "transaction_date", "document_number", "product_code", "customer_code", "quantity",
    "employee_id", "customer_name", "description", "uom",
)


def net_sellout_rows(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, extra: Sequence[str] = ()) -> DataFrame:
    """Net sell-out rows, unsorted; ``extra`` keeps further columns of both exports."""
    invoices = t.invoice_lines.where(is_not("item_type", cfg.tax_item_type)).select(
        F.col("invoice_no").alias("document_number"),
        F.col("invoice_date").alias("transaction_date"),
        "employee_id", "customer_code", "customer_name",
        F.col("item_code").alias("product_code"),
        "description", "uom", "quantity", *extra,
    )
    returns = t.return_lines.where(is_not("return_type", cfg.excluded_return_type)).select(
        F.col("return_no").alias("document_number"),
        F.col("return_date").alias("transaction_date"),
        "employee_id", "customer_code", "customer_name", "product_code", "description", "uom",
        returned_quantity("quantity").alias("quantity"), *extra,
    )
    rows = invoices.unionByName(returns)
    if cfg.sellout_token is not None:
        rows = rows.where(F.col("product_code").contains(cfg.sellout_token))
    return rows


def net_sellout(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Net sell-out report, ordered by transaction date."""
    return net_sellout_rows(t, cfg).orderBy(F.col("transaction_date").asc_nulls_last())


def report_preview(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the net sell-out report under a total order (a top-n, no full sort)."""
    return net_sellout_rows(t, cfg).orderBy(*[F.col(c).asc_nulls_last() for c in PREVIEW_ORDER]).limit(n)


# Reference SQL (DuckDB) for net sell-out and its preview.
NET_SELLOUT_SQL = """
SELECT invoice_no AS document_number, invoice_date AS transaction_date, employee_id, customer_code,
       customer_name, item_code AS product_code, description, uom, quantity
FROM invoice_lines WHERE item_type IS DISTINCT FROM 'ITM_SALES_TAX'
UNION ALL
SELECT return_no, return_date, employee_id, customer_code, customer_name, product_code, description, uom,
       CAST(-abs(quantity) AS DECIMAL(18,4))
FROM return_lines WHERE return_type IS DISTINCT FROM 'CUSTOMER_RETURN'"""

REPORT_PREVIEW_SQL = f"""SELECT * FROM ({NET_SELLOUT_SQL})
ORDER BY transaction_date NULLS LAST, document_number NULLS LAST, product_code NULLS LAST,
         customer_code NULLS LAST, quantity NULLS LAST, employee_id NULLS LAST, customer_name NULLS LAST,
         description NULLS LAST, uom NULLS LAST
LIMIT 5"""
