"""The scheduled runs: the daily close of business and the month-end close.

Each run writes its reports under its run key (report date or month), replacing only that
key's earlier output, then reads back what it wrote to return one control row per report.
Rerunning a date gives the same rows and never adds to them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.config import DEFAULT_SETTINGS, MONTH_END_SETTINGS, ReportSettings
from salesmart.operators.relational import filled_counts
from salesmart.plans.customers import CUSTOMER_MASTER_LIST_CTE, MASTER_LIST_COLUMNS, customer_master_list
from salesmart.plans.pricing import STANDARD_PRICE_LIST_CTE, VAN_PRICE_LIST_CTE, standard_price_list, van_price_list
from salesmart.plans.sales import (
    NET_INVOICED_ROWS_CTE,
    SALES_ORDER_ROWS_CTE,
    SERVED_INVOICE_ROWS_CTE,
    net_invoiced,
    net_invoiced_rows,
    report_totals_of,
    sales_orders,
    served_invoice,
)
from salesmart.plans.sellout import NET_SELLOUT_SQL, net_sellout
from salesmart.schemas import REPORT_MONEY
from salesmart.sources.sinks import read_partition, write_partition
from salesmart.sources.tables import Tables

# The seven daily reports and the column whose sum is each one's control total.
DAILY_REPORTS = {
    "customer_master_list": None,
    "standard_price_list": "case_price",
    "van_price_list": "case_price",
    "net_invoiced": "net_value",
    "sales_orders": "value",
    "served_invoice": "value",
    "net_sellout": "quantity",
}
MONTH_END_REPORTS = {
    "net_invoiced": "net_value",
    "standard_price_list": "case_price",
    "van_price_list": "case_price",
}


def latest_invoice_date(t: Tables) -> date:
    """The latest invoice date of the export: the default report date of a run."""
    return t.invoice_lines.agg(F.max("invoice_date")).first()[0]


def _control_rows(t: Tables, output_root: str, reports: dict[str, str | None], key: str, value) -> DataFrame:
    rows = []
    for name, measure in reports.items():
        written = read_partition(t.spark, f"{output_root}/{name}", key, value)
        total: Column = (
            F.coalesce(F.sum(measure), F.lit(0)).cast(REPORT_MONEY) if measure else F.lit(None).cast(REPORT_MONEY)
        )
        rows.append(
            written.agg(
                F.lit(name).alias("report"),
                F.count(F.lit(1)).alias("row_count"),
                total.alias("value_total"),
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def daily_close(
    t: Tables,
    cfg: ReportSettings = DEFAULT_SETTINGS,
    report_date: date | None = None,
    output_root: str = "",
) -> DataFrame:
    """Write the seven daily reports and their control tables under ``report_date``.

    Reports: customer master list, price lists M0 and M3, net invoiced, sales orders,
    served invoice and net sell-out. Controls: the report totals of the three sales
    reports, the customer list's non-blank counts and the number of logged wrong
    documents. Returns one row per report: report, report_date, row_count, value_total.
    """
    if not output_root:
        raise ValueError("output_root is required")
    report_date = report_date or latest_invoice_date(t)
    reports = {
        "customer_master_list": customer_master_list(t, cfg),
        "standard_price_list": standard_price_list(t, cfg),
        "van_price_list": van_price_list(t, cfg),
        "net_invoiced": net_invoiced(t, cfg),
        "sales_orders": sales_orders(t, cfg),
        "served_invoice": served_invoice(t, cfg),
        "net_sellout": net_sellout(t, cfg),
    }
    for name, df in reports.items():
        write_partition(df, f"{output_root}/{name}", "report_date", report_date)

    # Control tables come from the partitions just written, so they match the reports
    # exactly and no report pipeline runs twice.
    def written(name: str) -> DataFrame:
        return read_partition(t.spark, f"{output_root}/{name}", "report_date", report_date)

    controls = {
        "report_totals": report_totals_of(written("net_invoiced"), written("served_invoice"), written("sales_orders")),
        "customer_list_filled_counts": filled_counts(written("customer_master_list").select(*MASTER_LIST_COLUMNS)),
        "correction_count": t.corrections.agg(F.count("invoice_key").alias("wrong_documents")),
    }
    for name, df in controls.items():
        write_partition(df, f"{output_root}/controls/{name}", "report_date", report_date)
    return _control_rows(t, output_root, DAILY_REPORTS, "report_date", report_date).select(
        "report", F.lit(report_date).alias("report_date"), "row_count", "value_total"
    )


def month_end_close(
    t: Tables,
    month: str | None = None,
    output_root: str = "",
    cfg: ReportSettings = MONTH_END_SETTINGS,
) -> DataFrame:
    """Write both price lists and the month's net invoiced under ``month`` ('YYYY-MM').

    The month-end settings apply no corrections and keep legacy codes as exported. Returns
    one row per report: report, month, row_count, value_total.
    """
    if not output_root:
        raise ValueError("output_root is required")
    month = month or latest_invoice_date(t).strftime("%Y-%m")
    first = F.to_date(F.lit(f"{month}-01"))
    in_month = (F.col("date") >= first) & (F.col("date") <= F.last_day(first))
    reports = {
        "net_invoiced": net_invoiced(t, cfg).where(in_month),
        "standard_price_list": standard_price_list(t, cfg),
        "van_price_list": van_price_list(t, cfg),
    }
    for name, df in reports.items():
        write_partition(df, f"{output_root}/{name}", "month", month)
    return _control_rows(t, output_root, MONTH_END_REPORTS, "month", month).select(
        "report", F.lit(month).alias("month"), "row_count", "value_total"
    )


def net_invoiced_for_month(t: Tables, month: str, cfg: ReportSettings = MONTH_END_SETTINGS) -> DataFrame:
    """Month-end net invoiced rows of ``month`` ('YYYY-MM'), unsorted."""
    first = F.to_date(F.lit(f"{month}-01"))
    return net_invoiced_rows(t, cfg).where((F.col("date") >= first) & (F.col("date") <= F.last_day(first)))


def rerun_report_date(
    t: Tables, report_date: date, output_root: str, cfg: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Restart a stopped or failed daily run of ``report_date``.

    Every report and control partition of the date is rewritten whole from the current
    inputs (a correction log changed later in the month takes effect), files of the
    stopped run are replaced rather than added to, and other dates are not touched, so
    running it twice leaves the same output as one clean run.
    """
    return daily_close(t, cfg, report_date, output_root)


# Reference SQL (DuckDB) for the control rows of the runs, built from the report CTEs; the
# report date and the month default to the latest invoice date of the export.
_LATEST = "(SELECT MAX(invoice_date) FROM invoice_lines)"

DAILY_CLOSE_SQL = f"""
WITH cml AS (WITH {CUSTOMER_MASTER_LIST_CTE} SELECT COUNT(*) AS n FROM customer_master_list),
     m0 AS (WITH {STANDARD_PRICE_LIST_CTE} SELECT COUNT(*) AS n, SUM(case_price) AS v FROM standard_price_list),
     m3 AS (WITH {VAN_PRICE_LIST_CTE} SELECT COUNT(*) AS n, SUM(case_price) AS v FROM van_price_list),
     ni AS (WITH {NET_INVOICED_ROWS_CTE} SELECT COUNT(*) AS n, SUM(net_value) AS v FROM net_invoiced),
     so AS (WITH {SALES_ORDER_ROWS_CTE} SELECT COUNT(*) AS n, SUM(value) AS v FROM sales_orders),
     si AS (WITH {SERVED_INVOICE_ROWS_CTE} SELECT COUNT(*) AS n, SUM(value) AS v FROM served_invoice),
     ns AS (SELECT COUNT(*) AS n, SUM(quantity) AS v FROM ({NET_SELLOUT_SQL}))
SELECT report, {_LATEST} AS report_date, row_count, CAST(value_total AS DECIMAL(38,6)) AS value_total FROM (
  SELECT 'customer_master_list' AS report, n AS row_count, NULL AS value_total FROM cml
  UNION ALL SELECT 'standard_price_list', n, COALESCE(v, 0) FROM m0
  UNION ALL SELECT 'van_price_list', n, COALESCE(v, 0) FROM m3
  UNION ALL SELECT 'net_invoiced', n, COALESCE(v, 0) FROM ni
  UNION ALL SELECT 'sales_orders', n, COALESCE(v, 0) FROM so
  UNION ALL SELECT 'served_invoice', n, COALESCE(v, 0) FROM si
  UNION ALL SELECT 'net_sellout', n, COALESCE(v, 0) FROM ns)"""
