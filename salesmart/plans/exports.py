"""Reports as files for people: the day's written reports under their printed headers."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import DEFAULT_SETTINGS, ReportSettings
from salesmart.plans import sales
from salesmart.sources.csv_files import read_csv
from salesmart.sources.sinks import read_partition, write_partition
from salesmart.sources.tables import Tables

# Printed headers of each report, in the order of its columns.
_SALES_START = ("Week", "Branch Name", "Employee Code", "Employee Name", "Channel")
_SALES_END = ("Sold To Customer Number", "Sold To Customer Name", "Category", "Product Code", "Product Description", "Volume", "Value", "FS", "Channel Type")
_PRICES = ("product_code", "product_description", "Case", "Subcase", "Piece")
REPORT_HEADERS = {
    "net_invoiced": (
        "RD Name", "Date", *_SALES_START, "Sold To Customer number", "Sold To Customer Name", "Category", "Product Code",
        "Product Description", "Volume", "Net Value", "Good Stock Returns", "Bad Stock Returns", "Channel_Classification",
        "Brgy", "Town", "Province", "FS", "RTM Model",
    ),
    "served_invoice": ("RD Name", "Invoice Date", *_SALES_START, *_SALES_END),
    "sales_orders": ("RD Name", "SO Date", *_SALES_START, *_SALES_END),
    "customer_master_list": (
        "BRANCH NAME", "CDAM", "FS", "CHANNEL", "SALES REP ID", "SALES REP NAME", "CUSTOMER CODE", "CUSTOMER NAME", "BARANGAY",
        "CITY", "PROVINCE", "STATUS", "RETAIL ENVIRONMENT", "PARTY CLASSIFICATION DESCRIPTION", "COVERAGE DAY", "WKLY COVERAGE",
        "FREQ COUNT", "FREQ",
    ),
    "standard_price_list": _PRICES,
    "van_price_list": _PRICES,
    "net_sellout": (
        "Document Number", "Transaction Date", "Employee ID", "Sold To Customer Number", "Sold To Customer Name", "Product Code",
        "Product/Item Description", "Product UOM", "Quantity",
    ),
}


def export_reports(spark: SparkSession, output_root: str, report_date: date, export_root: str, fmt: str = "csv") -> None:
    """Write the reports of a finished daily close again under ``export_root``, one table per
    report, with printed headers and ordered by date and customer where a report has them."""
    for name, headers in REPORT_HEADERS.items():
        report = read_partition(spark, f"{output_root}/{name}", "report_date", report_date).drop("report_date")
        order = [c for c in ("date", "transaction_date", "customer_code", "product_code") if c in report.columns]
        write_partition(
            report.orderBy(*order), f"{export_root}/{name}", "report_date", report_date, fmt,
            dict(zip(report.columns, headers, strict=True)),
        )


# The headers under which readers expect sums.
SUMMED_HEADERS = ("Volume", "Value", "Net Value", "Good Stock Returns", "Bad Stock Returns")


def file_contents(spark: SparkSession, path: str, report: str) -> DataFrame:
    """What a published file holds: per column its position, header, filled values and total."""
    rows = read_csv(spark, path)
    counts = rows.agg(*(
        F.struct(
            F.lit(report).alias("report"), F.lit(place).alias("position"), F.lit(header).alias("header"),
            F.count_if(F.col(f"`{header}`") != "").alias("filled"),
            (F.coalesce(F.sum(F.col(f"`{header}`").cast("double")), F.lit(0.0)) if header in SUMMED_HEADERS else F.lit(None).cast("double")).alias("total"),
        ).alias(f"c{place}") for place, header in enumerate(rows.columns, 1)))
    return counts.select(F.inline(F.array(*counts.columns)))


def publish_sales_reports(
    t: Tables, report_date: date, export_root: str, cfg: ReportSettings = DEFAULT_SETTINGS, compression: str = "gzip"
) -> DataFrame:
    """Write the three sales reports as comma-separated files under their printed headers.

    The report date's earlier files are replaced. Text comes back from the files exactly as it
    went in. The files are packed with gzip (``.csv.gz``), as the lines repeat most of their text;
    ``compression="none"`` leaves them plain. Returns the files' contents as read back, one row
    per report and column.
    """
    packing = {"compression": compression, "zlib.compress.level": "BEST_SPEED"}
    contents = []
    for name, build in (("net_invoiced", sales.net_invoiced), ("served_invoice", sales.served_invoice), ("sales_orders", sales.sales_orders)):
        report = build(t, cfg)
        headers = dict(zip(report.columns, REPORT_HEADERS[name], strict=True))
        path = write_partition(report, f"{export_root}/{name}", "report_date", report_date, "csv", headers, packing)
        contents.append(file_contents(t.spark, path, name))
    return reduce(DataFrame.unionByName, contents)
