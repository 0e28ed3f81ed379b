"""The three sales reports: net invoiced (the flagship), served invoice and sales orders.

All three share one enrichment chain: keep dates found in the calendar and take the week,
join every customer-master row of the customer, every category row of the product as
exported and every supervisor row of the customer's rep (missing keys match each other,
repeated lookup keys multiply rows), strip the legacy marker from the product code, then
join every standard-list price row of the stripped code for the case volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.config import DEFAULT_SETTINGS, ReportSettings
from salesmart.functions.expressions import case_volume, strip_legacy
from salesmart.operators.relational import lookup_in_order
from salesmart.plans.prepare import (
    PREPARED_INVOICES_CTE,
    PREPARED_ORDERS_CTE,
    RETURN_STOCK_PIVOT_CTE,
    prepare_invoices,
    prepare_orders,
    return_stock_pivot,
)
from salesmart.plans.pricing import PRICE_REFERENCE_CTE, STANDARD_PRICE_LIST_CTE, price_reference, standard_price_list
from salesmart.schemas import REPORT_MONEY
from salesmart.sources.tables import Tables

# Customer-master columns carried into the reports, under their report names.
_CUSTOMER_FIELDS = {
    "customer_name": "m_customer_name",
    "rep_id": "employee_code",
    "rep_name": "employee_name",
    "key_account": "channel",
    "classification": "classification",
    "branch": "branch",
    "barangay": "barangay",
    "city": "town",
    "province": "province",
    "rtm_model": "rtm_model",
}
_REPORT_ORDER = ("date", "customer_code")


def case_prices(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Case prices joined for volumes: every M0 row of a code, or one per code with
    ``unique_price``."""
    if cfg.unique_price:
        return price_reference(t, cfg)
    return standard_price_list(t, cfg).select("product_code", "case_price")


def enrich_sales(
    facts: DataFrame, t: Tables, value_col: str, cfg: ReportSettings = DEFAULT_SETTINGS, in_order: bool = False
) -> DataFrame:
    """Enrich fact rows (date, customer_code, product_code, description, measures).

    The calendar join comes first because it is the only filter; the result is the same
    as joining it after the outer joins. ``in_order`` deals the facts out by date and customer
    while they are narrow, for reports that are sorted so.
    """
    calendar = t.calendar.select(F.col("date").alias("_cal_date"), "week")
    customers = t.customers.select("customer_code", *[F.col(src).alias(dst) for src, dst in _CUSTOMER_FIELDS.items()])
    categories = t.categories.select(F.col("product_code").alias("_cat_code"), "category")
    supervisors = t.supervisors.select(F.col("rep_id").alias("_sup_rep"), "supervisor")
    prices = case_prices(t, cfg).select(F.col("product_code").alias("_price_code"), "case_price")
    rows = facts.join(calendar, F.col("date") == F.col("_cal_date"), "inner").drop("_cal_date")
    if in_order:
        rows = lookup_in_order(rows, customers, "customer_code", _REPORT_ORDER)
    else:
        customers = customers.withColumnRenamed("customer_code", "_cust_code")
        rows = rows.join(customers, F.col("customer_code").eqNullSafe(F.col("_cust_code")), "left")
    rows = (
        rows.join(categories, F.col("product_code").eqNullSafe(F.col("_cat_code")), "left")
        .join(supervisors, F.col("employee_code").eqNullSafe(F.col("_sup_rep")), "left")
    )
    stripped = strip_legacy("product_code", cfg.legacy_marker)
    rows = rows.select(
        "*",
        stripped.alias("_stripped_code"),
        F.lit(cfg.distributor_name).cast("string").alias("rd_name"),
    ).join(prices, F.col("_stripped_code") == F.col("_price_code"), "left")
    return rows.select(
        "*", case_volume(value_col, "case_price").alias("volume")
    ).withColumn("product_code", F.col("_stripped_code"))


def _sorted(df: DataFrame) -> DataFrame:
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in _REPORT_ORDER])


def served_invoice_rows(
    t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, extra: Sequence[str] = (), in_order: bool = False
) -> DataFrame:
    """Served-invoice report rows, unsorted; ``extra`` keeps further columns of the export."""
    facts = prepare_invoices(t, cfg, extra).select(
        F.col("invoice_date").alias("date"), "customer_code", "product_code", "description",
        F.col("amount").cast(REPORT_MONEY).alias("value"), *extra,
    )
    return _served_layout(enrich_sales(facts, t, "value", cfg, in_order), extra)


def _served_layout(rows: DataFrame, extra: Sequence[str]) -> DataFrame:
    return rows.select(
        "rd_name", "date", "week", "branch", "employee_code", "employee_name", "channel",
        "customer_code", F.col("m_customer_name").alias("customer_name"), "category",
        "product_code", "description", "volume", "value", "supervisor",
        F.col("classification").alias("channel_type"), *extra,
    )


def served_invoice(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Served-invoice report: prepared invoice lines, enriched, ordered by date and customer."""
    return _sorted(served_invoice_rows(t, cfg, in_order=True))


def sales_order_rows(
    t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, extra: Sequence[str] = (), in_order: bool = False
) -> DataFrame:
    """Sales-order report rows, unsorted; ``extra`` keeps further columns of the export."""
    facts = prepare_orders(t, cfg, extra).select(
        F.col("order_date").alias("date"), "customer_code", "product_code", "description", "value", *extra
    )
    return _served_layout(enrich_sales(facts, t, "value", cfg, in_order), extra)


def sales_orders(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Sales-order report: invoiced order lines with VAT, net of corrected invoices."""
    return _sorted(sales_order_rows(t, cfg, in_order=True))


def net_invoiced_rows(
    t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, extra: Sequence[str] = (), in_order: bool = False
) -> DataFrame:
    """Net-invoiced report rows, unsorted.

    Invoice lines and return groups are stacked as separate rows before one shared
    enrichment; a return group has served 0 and so a negative net value. ``extra`` keeps
    further columns of both exports.
    """
    zero = F.lit(0).cast(REPORT_MONEY)
    served = prepare_invoices(t, cfg, extra).select(
        F.col("invoice_date").alias("date"), "customer_code", "product_code", "description",
        F.col("amount").cast(REPORT_MONEY).alias("served"),
        zero.alias("good_returns"), zero.alias("bad_returns"), *extra,
    )
    returns = return_stock_pivot(t, cfg, extra).select(
        F.col("return_date").alias("date"), "customer_code", "product_code", "description",
        zero.alias("served"), "good_returns", "bad_returns", *extra,
    )
    facts = served.unionByName(returns).withColumn(
        "net_value",
        (F.col("served") - F.col("good_returns") - F.col("bad_returns")).cast(REPORT_MONEY),
    )
    rows = enrich_sales(facts, t, "net_value", cfg, in_order)
    return rows.select(
        "rd_name", "date", "week", "branch", "employee_code", "employee_name", "channel",
        "customer_code", F.col("m_customer_name").alias("customer_name"), "category",
        "product_code", "description", "volume", "net_value", "good_returns", "bad_returns",
        F.col("classification").alias("channel_classification"), "barangay", "town",
        "province", "supervisor", "rtm_model", *extra,
    )


def _grouped_facts(facts: DataFrame, measures: list[str]) -> DataFrame:
    """Facts summed per (date, customer, product as exported) with their line count.

    Every enrichment join keys on these three columns (or on attributes they determine),
    the measures are additive and the case volume is linear in value, so enriching the
    sums gives the same totals as enriching each line, with far fewer rows in the joins.
    """
    return facts.groupBy("date", "customer_code", "product_code").agg(
        *[F.sum(m).cast(REPORT_MONEY).alias(m) for m in measures], F.count(F.lit(1)).alias("lines")
    )


_GROUP_COLUMNS = ("date", "week", "branch", "employee_code", "customer_code", "category", "product_code", "supervisor")


def net_invoiced_groups(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Net-invoiced measures per (date, customer, product) after enrichment, with ``lines``
    = the number of report rows they stand for; sums over them equal sums over the report."""
    zero = F.lit(0).cast(REPORT_MONEY)
    served = prepare_invoices(t, cfg).select(
        F.col("invoice_date").alias("date"), "customer_code", "product_code",
        F.col("amount").cast(REPORT_MONEY).alias("served"), zero.alias("good_returns"), zero.alias("bad_returns"),
    )
    returns = return_stock_pivot(t, cfg).select(
        F.col("return_date").alias("date"), "customer_code", "product_code",
        zero.alias("served"), "good_returns", "bad_returns",
    )
    groups = _grouped_facts(served.unionByName(returns), ["served", "good_returns", "bad_returns"]).withColumn(
        "net_value", (F.col("served") - F.col("good_returns") - F.col("bad_returns")).cast(REPORT_MONEY)
    )
    rows = enrich_sales(groups, t, "net_value", cfg)
    # A group joined to several lookup rows stands for that many report rows per line.
    return rows.select(
        *_GROUP_COLUMNS, "net_value", "good_returns", "bad_returns", "volume", "lines"
    )


def served_invoice_groups(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Served-invoice measures per (date, customer, product) after enrichment, with ``lines``."""
    facts = prepare_invoices(t, cfg).select(
        F.col("invoice_date").alias("date"), "customer_code", "product_code",
        F.col("amount").cast(REPORT_MONEY).alias("value"),
    )
    rows = enrich_sales(_grouped_facts(facts, ["value"]), t, "value", cfg)
    return rows.select(*_GROUP_COLUMNS, "value", "volume", "lines")


def sales_order_groups(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Sales-order measures per (date, customer, product) after enrichment, with ``lines``."""
    facts = prepare_orders(t, cfg).select(
        F.col("order_date").alias("date"), "customer_code", "product_code", "value"
    )
    rows = enrich_sales(_grouped_facts(facts, ["value"]), t, "value", cfg)
    return rows.select(*_GROUP_COLUMNS, "value", "volume", "lines")


def net_invoiced(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Net-invoiced report: served lines and return groups, enriched, by date and customer."""
    return _sorted(net_invoiced_rows(t, cfg, in_order=True))


def unique_price_net_invoiced(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Net invoiced with a case-price lookup that never multiplies rows."""
    return net_invoiced(t, cfg.with_(unique_price=True))


def report_totals_of(net: DataFrame, served: DataFrame, orders: DataFrame) -> DataFrame:
    """Grand totals of given net-invoiced, served-invoice and sales-order rows (0 for an
    empty report); used on freshly built reports or on reports read back from storage."""
    zero_money = F.lit(0).cast(REPORT_MONEY)

    def totals(df: DataFrame, name: str, value: str, returns: bool) -> DataFrame:
        none = F.lit(None).cast(REPORT_MONEY)
        return df.agg(
            F.lit(name).alias("report"),
            F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
            F.coalesce(F.sum(value), zero_money).cast(REPORT_MONEY).alias("value"),
            (F.coalesce(F.sum("good_returns"), zero_money) if returns else none).cast(REPORT_MONEY).alias("good_returns"),
            (F.coalesce(F.sum("bad_returns"), zero_money) if returns else none).cast(REPORT_MONEY).alias("bad_returns"),
        )

    return (
        totals(net, "net_invoiced", "net_value", True)
        .unionByName(totals(served, "served_invoice", "value", False))
        .unionByName(totals(orders, "sales_orders", "value", False))
    )


def report_totals(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Grand totals under the three sales reports (0 for an empty report)."""
    return report_totals_of(net_invoiced_groups(t, cfg), served_invoice_groups(t, cfg), sales_order_groups(t, cfg))


# Reference SQL (DuckDB) for the sales reports, built from the shared fact and price CTEs.


def _enriched_cte(facts: str, price_table: str) -> str:
    return f"""
enriched AS (
  SELECT f.*, cal.week, cu.customer_name AS m_customer_name, cu.rep_id, cu.rep_name,
         cu.key_account, cu.classification, cu.branch, cu.barangay, cu.city, cu.province,
         cu.rtm_model, cat.category, s.supervisor, replace(f.product_code, '_old', '') AS code
  FROM {facts} f
  JOIN calendar cal ON cal.date = f.date
  LEFT JOIN customers cu ON cu.customer_code IS NOT DISTINCT FROM f.customer_code
  LEFT JOIN categories cat ON cat.product_code IS NOT DISTINCT FROM f.product_code
  LEFT JOIN supervisors s ON s.rep_id IS NOT DISTINCT FROM cu.rep_id
),
priced AS (
  SELECT e.*, CASE WHEN p.case_price IS NULL OR p.case_price = 0 THEN 0.0
                   ELSE CAST(e.value AS DOUBLE) / CAST(p.case_price AS DOUBLE) END AS volume
  FROM enriched e LEFT JOIN {price_table} p ON p.product_code = e.code
)"""


_SERVED_SELECT = """
SELECT CAST(NULL AS VARCHAR) AS rd_name, date, week, branch, rep_id AS employee_code,
       rep_name AS employee_name, key_account AS channel, customer_code,
       m_customer_name AS customer_name, category, code AS product_code, description, volume,
       CAST(value AS DECIMAL(38,6)) AS value, supervisor, classification AS channel_type
FROM priced"""

SERVED_INVOICE_ROWS_CTE = f"""{PREPARED_INVOICES_CTE}, {STANDARD_PRICE_LIST_CTE},
served_facts AS (
  SELECT invoice_date AS date, customer_code, product_code, description,
         CAST(amount AS DECIMAL(38,6)) AS value FROM prepared_invoices
), {_enriched_cte("served_facts", "standard_price_list")},
served_invoice AS ({_SERVED_SELECT})"""

SALES_ORDER_ROWS_CTE = f"""{PREPARED_ORDERS_CTE}, {STANDARD_PRICE_LIST_CTE},
order_facts AS (
  SELECT order_date AS date, customer_code, product_code, description, value FROM prepared_orders
), {_enriched_cte("order_facts", "standard_price_list")},
sales_orders AS ({_SERVED_SELECT})"""


def _net_invoiced_rows_cte(price_cte: str, price_table: str) -> str:
    return f"""{PREPARED_INVOICES_CTE}, {RETURN_STOCK_PIVOT_CTE}, {price_cte},
net_facts AS (
  SELECT invoice_date AS date, customer_code, product_code, description,
         CAST(amount AS DECIMAL(38,6)) AS value, CAST(0 AS DECIMAL(38,6)) AS good_returns,
         CAST(0 AS DECIMAL(38,6)) AS bad_returns
  FROM prepared_invoices
  UNION ALL
  SELECT return_date, customer_code, product_code, description,
         CAST(0 - good_returns - bad_returns AS DECIMAL(38,6)), good_returns, bad_returns
  FROM return_stock_pivot
), {_enriched_cte("net_facts", price_table)},
net_invoiced AS (
  SELECT CAST(NULL AS VARCHAR) AS rd_name, date, week, branch, rep_id AS employee_code,
         rep_name AS employee_name, key_account AS channel, customer_code,
         m_customer_name AS customer_name, category, code AS product_code, description, volume,
         CAST(value AS DECIMAL(38,6)) AS net_value, good_returns, bad_returns,
         classification AS channel_classification, barangay, city AS town, province,
         supervisor, rtm_model
  FROM priced
)"""


NET_INVOICED_ROWS_CTE = _net_invoiced_rows_cte(STANDARD_PRICE_LIST_CTE, "standard_price_list")
UNIQUE_PRICE_NET_INVOICED_ROWS_CTE = _net_invoiced_rows_cte(PRICE_REFERENCE_CTE, "price_reference")

SERVED_INVOICE_SQL = f"WITH {SERVED_INVOICE_ROWS_CTE} SELECT * FROM served_invoice"
SALES_ORDERS_SQL = f"WITH {SALES_ORDER_ROWS_CTE} SELECT * FROM sales_orders"
NET_INVOICED_SQL = f"WITH {NET_INVOICED_ROWS_CTE} SELECT * FROM net_invoiced"
UNIQUE_PRICE_NET_INVOICED_SQL = f"WITH {UNIQUE_PRICE_NET_INVOICED_ROWS_CTE} SELECT * FROM net_invoiced"

REPORT_TOTALS_SQL = f"""
WITH n AS (WITH {NET_INVOICED_ROWS_CTE}
           SELECT 'net_invoiced' AS report, COALESCE(SUM(volume), 0.0) AS volume,
                  CAST(COALESCE(SUM(net_value), 0) AS DECIMAL(38,6)) AS value,
                  CAST(COALESCE(SUM(good_returns), 0) AS DECIMAL(38,6)) AS good_returns,
                  CAST(COALESCE(SUM(bad_returns), 0) AS DECIMAL(38,6)) AS bad_returns
           FROM net_invoiced),
     s AS (WITH {SERVED_INVOICE_ROWS_CTE}
           SELECT 'served_invoice', COALESCE(SUM(volume), 0.0),
                  CAST(COALESCE(SUM(value), 0) AS DECIMAL(38,6)),
                  CAST(NULL AS DECIMAL(38,6)), CAST(NULL AS DECIMAL(38,6))
           FROM served_invoice),
     o AS (WITH {SALES_ORDER_ROWS_CTE}
           SELECT 'sales_orders', COALESCE(SUM(volume), 0.0),
                  CAST(COALESCE(SUM(value), 0) AS DECIMAL(38,6)),
                  CAST(NULL AS DECIMAL(38,6)), CAST(NULL AS DECIMAL(38,6))
           FROM sales_orders)
SELECT * FROM n UNION ALL SELECT * FROM s UNION ALL SELECT * FROM o"""
