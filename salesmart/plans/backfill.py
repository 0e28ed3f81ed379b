"""Rebuilding the sales reports of past report dates.

A report date's run sees the exports of that day and the correction log of its month. Here all
dates are rebuilt by one plan each report: rows carry their report date, and document numbers
are marked with the month or day in which they may meet, so that the reports' own rules keep
the dates apart.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.config import DEFAULT_SETTINGS, ReportSettings
from salesmart.functions.expressions import written_date
from salesmart.plans.sales import net_invoiced_rows, sales_order_rows, served_invoice_rows
from salesmart.plans.sellout import net_sellout_rows
from salesmart.schemas import REPORT_MONEY
from salesmart.session import state_root
from salesmart.sources.sinks import write_partitions
from salesmart.sources.tables import Tables

EXPORTS = ("invoice_lines", "return_lines", "order_lines")
# The rebuilt reports: their rows, the column of their control total, and their order.
REPORTS = {
    "net_invoiced": (net_invoiced_rows, "net_value", ("date", "customer_code")),
    "served_invoice": (served_invoice_rows, "value", ("date", "customer_code")),
    "sales_orders": (sales_order_rows, "value", ("date", "customer_code")),
    "net_sellout": (net_sellout_rows, "quantity", ("transaction_date",)),
}


def as_date(day: date | str) -> date:
    """A date, or dotted text such as '1.20.25' or '01.20.25' for January 20, 2025."""
    return datetime.strptime(day, "%m.%d.%y").date() if isinstance(day, str) else day


def of_report_dates(t: Tables, first_date: date | str | None = None, last_date: date | str | None = None) -> Tables:
    """The tables with ``report_date`` in the exports, limited to the dates asked for."""
    exported = written_date("exported_at")
    within = F.lit(True)
    if first_date is not None:
        within = within & (exported >= F.lit(as_date(first_date)))
    if last_date is not None:
        within = within & (exported <= F.lit(as_date(last_date)))
    for name in EXPORTS:
        t = t.with_table(name, t[name].where(within).withColumn("report_date", exported))
    return t


def kept_apart(t: Tables) -> Tables:
    """The tables of several report dates with document numbers that only meet where they may.

    Invoice and return numbers get their month in front, as do the keys of the correction log:
    a log entry then only meets documents exported in its month. Order numbers get the day, as
    an order is only withdrawn by a wrong invoice of the same day's export.
    """
    def marked(moment: Column, unit: str, columns: Sequence[str]) -> dict[str, Column]:
        return {c: F.concat(F.date_format(moment, unit), F.lit("/"), F.col(c)) for c in columns}

    day, month = "yyyy-MM-dd", "yyyy-MM"
    exported, logged = F.col("report_date"), written_date("logged_at")
    invoices = t.invoice_lines.withColumns(marked(exported, month, ["invoice_no"]) | marked(exported, day, ["order_no"]))
    return (t.with_table("invoice_lines", invoices)
            .with_table("return_lines", t.return_lines.withColumns(marked(exported, month, ["return_no"])))
            .with_table("order_lines", t.order_lines.withColumns(marked(exported, day, ["order_no"])))
            .with_table("corrections", t.corrections.withColumns(marked(logged, month, ["invoice_key", "return_key"]))))


def backfill_daily_reports(
    t: Tables,
    output_root: str,
    first_date: date | str | None = None,
    last_date: date | str | None = None,
    cfg: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write net invoiced, served invoice, sales orders and net sell-out again for every report
    date from ``first_date`` to ``last_date``, by default all that have exports.

    Each report is written under its dates and replaces their earlier output; other dates are
    left as they are. A date rebuilt alone gets the same rows. Returns one row per report date
    and report, read back from the files: row_count and value_total, 0 for an empty report.
    """
    state_root(t.spark)
    exports = of_report_dates(t, first_date, last_date)
    apart = kept_apart(exports)
    dates = reduce(DataFrame.union, (exports[name].select("report_date") for name in EXPORTS)).distinct().checkpoint()
    wanted = [r[0] for r in dates.collect()]
    controls = []
    for name, (rows, measure, order) in REPORTS.items():
        # Net sell-out shows document numbers and ignores the log, so it takes them as exported.
        report = rows(exports if name == "net_sellout" else apart, cfg, ("report_date",))
        path = f"{output_root}/{name}"
        write_partitions(report, path, "report_date", wanted, order)
        written = t.spark.read.schema(report.schema).parquet(path).groupBy(F.col("report_date").alias("_date")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(measure).alias("total"))
        controls.append(dates.join(written, F.col("report_date") == F.col("_date"), "left").select(
            "report_date", F.lit(name).alias("report"), F.coalesce("rows", F.lit(0)).cast("long").alias("row_count"),
            F.coalesce("total", F.lit(0)).cast(REPORT_MONEY).alias("value_total")))
    return reduce(DataFrame.unionByName, controls)
