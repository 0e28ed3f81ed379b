"""Preparing the three fact exports for the sales reports.

Invoices lose their sales-tax lines and the lines recorded as wrong; returns lose their
recorded lines, gain VAT and are summed into good and bad stock per date, customer,
product and description; orders keep the invoiced ones, gain VAT and lose every line whose
order and product had an invoice recorded as wrong.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.config import DEFAULT_SETTINGS, ReportSettings
from salesmart.functions.expressions import document_key, is_not, stock_condition, with_vat
from salesmart.operators.relational import conditional_sums, exclude_keys
from salesmart.schemas import MONEY, REPORT_MONEY
from salesmart.sources.tables import Tables

PREPARED_INVOICE_COLUMNS = (
    "invoice_date", "invoice_no", "order_no", "customer_code", "product_code",
    "description", "amount", "item_type",
)
RETURN_GROUP_KEYS = ("return_date", "customer_code", "product_code", "description")


def goods_lines(invoices: DataFrame, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Invoice lines other than sales-tax lines (a missing item type is kept)."""
    return invoices.where(is_not("item_type", cfg.tax_item_type))


def prepare_invoices(
    t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, extra: Sequence[str] = ()
) -> DataFrame:
    """Invoice lines fit for the sales reports, at line grain.

    Drops sales-tax lines and, when corrections apply, every line whose invoice number and
    product code joined by '_' is a logged invoice key. A missing amount becomes 0; invoice
    amounts already include VAT. ``extra`` keeps further export columns.
    """
    lines = goods_lines(t.invoice_lines, cfg)
    if cfg.apply_corrections:
        lines = exclude_keys(lines, document_key("invoice_no", "product_code"), t.corrections, "invoice_key")
    amount = F.coalesce(F.col("amount"), F.lit(0).cast(MONEY)).alias("amount")
    return lines.select(
        *[amount if c == "amount" else F.col(c) for c in PREPARED_INVOICE_COLUMNS], *extra
    )


def kept_returns(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Return lines left after the correction log, with VAT-inclusive value and stock condition."""
    lines = t.return_lines
    if cfg.apply_corrections:
        lines = exclude_keys(lines, document_key("return_no", "product_code"), t.corrections, "return_key")
    return valued_returns(lines, cfg)


def valued_returns(lines: DataFrame, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Return lines with their VAT-inclusive ``value`` and the ``condition`` of the stock."""
    return lines.withColumn("value", with_vat("amount", cfg.vat_factor)).withColumn("condition", stock_condition("facility"))


def countable_returns(lines: DataFrame) -> DataFrame:
    """Valued return lines that count in the reports: no stock condition or grouping value is missing."""
    return lines.where(
        F.col("condition").isNotNull()
        & F.col("return_date").isNotNull()
        & F.col("customer_code").isNotNull()
        & F.col("product_code").isNotNull()
        & F.col("description").isNotNull()
    )


def return_stock_pivot(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, extra: Sequence[str] = ()) -> DataFrame:
    """Returns summed per date, customer, product and description into good and bad stock.

    Lines with no stock condition or a missing grouping value are left out; a group with
    no good (bad) line shows 0. Repeated lines add up. ``extra`` names further columns to
    group by.
    """
    pivoted = conditional_sums(
        countable_returns(kept_returns(t, cfg)), [*RETURN_GROUP_KEYS, *extra], "condition", {"good_returns": "FG", "bad_returns": "BO"}, "value"
    )
    return pivoted.select(
        *RETURN_GROUP_KEYS,
        F.col("good_returns").cast(REPORT_MONEY).alias("good_returns"),
        F.col("bad_returns").cast(REPORT_MONEY).alias("bad_returns"),
        *extra,
    )


def affected_order_keys(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Order-and-product keys ('<order>_<product>') of the non-tax invoice lines logged as wrong."""
    logged = t.corrections.select(F.col("invoice_key")).where(F.col("invoice_key").isNotNull())
    hit = goods_lines(t.invoice_lines, cfg).join(
        logged, document_key("invoice_no", "product_code") == F.col("invoice_key"), "left_semi"
    )
    return (
        hit.select(document_key("order_no", "product_code").alias("order_key"))
        .where(F.col("order_key").isNotNull())
        .distinct()
    )


def prepare_orders(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, extra: Sequence[str] = ()) -> DataFrame:
    """Invoiced order lines with VAT, without the lines whose order and product had an
    invoice line logged as wrong."""
    orders = t.order_lines.where(F.col("status") == F.lit(cfg.order_status))
    if cfg.apply_corrections:
        orders = exclude_keys(orders, document_key("order_no", "product_code"), affected_order_keys(t, cfg), "order_key")
    return orders.select(
        "order_date", "order_no", "customer_code", "product_code", "description",
        with_vat("amount", cfg.vat_factor).cast(REPORT_MONEY).alias("value"),
        *extra,
    )


# Reference SQL (DuckDB, tables registered as views under their names) stating the same
# results independently of the DataFrame code; the tests compare the two.
PREPARED_INVOICES_CTE = """
prepared_invoices AS (
  SELECT i.invoice_date, i.invoice_no, i.order_no, i.customer_code, i.product_code,
         i.description, CAST(COALESCE(i.amount, 0) AS DECIMAL(18,4)) AS amount, i.item_type,
         i.source_file, i.source_row
  FROM invoice_lines i
  WHERE i.item_type IS DISTINCT FROM 'ITM_SALES_TAX'
    AND NOT EXISTS (SELECT 1 FROM corrections c
                    WHERE c.invoice_key = i.invoice_no || '_' || i.product_code)
)"""

RETURN_STOCK_PIVOT_CTE = """
return_stock_pivot AS (
  SELECT return_date, customer_code, product_code, description,
         CAST(SUM(CASE WHEN cond = 'FG' THEN v ELSE 0 END) AS DECIMAL(38,6)) AS good_returns,
         CAST(SUM(CASE WHEN cond = 'BO' THEN v ELSE 0 END) AS DECIMAL(38,6)) AS bad_returns
  FROM (
    SELECT r.*, COALESCE(r.amount, 0) * 1.12 AS v,
           NULLIF(regexp_extract(replace(r.facility, 'Virtual', 'FG'),
                  '(^|[^A-Za-z0-9_])(FG|BO)([^A-Za-z0-9_]|$)', 2), '') AS cond
    FROM return_lines r
    WHERE NOT EXISTS (SELECT 1 FROM corrections c
                      WHERE c.return_key = r.return_no || '_' || r.product_code)
  ) x
  WHERE cond IS NOT NULL AND return_date IS NOT NULL AND customer_code IS NOT NULL
    AND product_code IS NOT NULL AND description IS NOT NULL
  GROUP BY return_date, customer_code, product_code, description
)"""

AFFECTED_ORDER_KEYS_CTE = """
affected_order_keys AS (
  SELECT DISTINCT i.order_no || '_' || i.product_code AS order_key
  FROM invoice_lines i
  WHERE i.item_type IS DISTINCT FROM 'ITM_SALES_TAX'
    AND i.order_no IS NOT NULL AND i.product_code IS NOT NULL
    AND EXISTS (SELECT 1 FROM corrections c
                WHERE c.invoice_key = i.invoice_no || '_' || i.product_code)
)"""

PREPARED_ORDERS_CTE = AFFECTED_ORDER_KEYS_CTE + """,
prepared_orders AS (
  SELECT o.order_date, o.order_no, o.customer_code, o.product_code, o.description,
         CAST(COALESCE(o.amount, 0) * 1.12 AS DECIMAL(38,6)) AS value,
         o.source_file, o.source_row
  FROM order_lines o
  WHERE o.status = 'Invoiced'
    AND NOT EXISTS (SELECT 1 FROM affected_order_keys k
                    WHERE k.order_key = o.order_no || '_' || o.product_code)
)"""

PREPARED_INVOICES_SQL = f"""WITH {PREPARED_INVOICES_CTE}
SELECT invoice_date, invoice_no, order_no, customer_code, product_code, description, amount, item_type
FROM prepared_invoices"""

RETURN_STOCK_PIVOT_SQL = f"WITH {RETURN_STOCK_PIVOT_CTE} SELECT * FROM return_stock_pivot"

AFFECTED_ORDER_KEYS_SQL = f"WITH {AFFECTED_ORDER_KEYS_CTE} SELECT * FROM affected_order_keys"

PREPARED_ORDERS_SQL = f"""WITH {PREPARED_ORDERS_CTE}
SELECT order_date, order_no, customer_code, product_code, description, value FROM prepared_orders"""
