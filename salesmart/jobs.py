"""Named jobs: each takes a Spark session and the folder holding the input tables
(``<root>/<table>.parquet``) and returns the job's DataFrame with default settings.

These are the entry points a scheduler or notebook calls; the functions they wrap take a
``Tables`` snapshot and ``ReportSettings`` for other locations and rules.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from salesmart.config import DEFAULT_SETTINGS
from salesmart.plans import (
    accounts,
    analysis,
    backfill,
    bridge,
    categories,
    consolidation,
    customers,
    exports,
    forecast,
    history,
    periods,
    prepare,
    pricing,
    profile,
    quality,
    runs,
    sales,
    sellout,
)
from salesmart.session import state_root
from salesmart.sources import landing
from salesmart.sources.sinks import partition_path, publish
from salesmart.sources.tables import open_tables


def _t(spark: SparkSession, root: str):
    return open_tables(spark, root)


def _published(spark: SparkSession, root: str, name: str) -> str:
    """Output folder of a published table for the inputs under ``root``: stable per input
    location, so running a job again replaces its earlier output."""
    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{state_root(spark)}/salesmart/published/{name}/{key}"


# Prepared facts and price lists.
def prepared_invoices(spark: SparkSession, root: str) -> DataFrame:
    return prepare.prepare_invoices(_t(spark, root), DEFAULT_SETTINGS)


def return_stock_pivot(spark: SparkSession, root: str) -> DataFrame:
    return prepare.return_stock_pivot(_t(spark, root), DEFAULT_SETTINGS)


def prepared_orders(spark: SparkSession, root: str) -> DataFrame:
    return prepare.prepare_orders(_t(spark, root), DEFAULT_SETTINGS)


def affected_order_keys(spark: SparkSession, root: str) -> DataFrame:
    return prepare.affected_order_keys(_t(spark, root), DEFAULT_SETTINGS)


def standard_price_list(spark: SparkSession, root: str) -> DataFrame:
    return pricing.standard_price_list(_t(spark, root), DEFAULT_SETTINGS)


def van_price_list(spark: SparkSession, root: str) -> DataFrame:
    return pricing.van_price_list(_t(spark, root), DEFAULT_SETTINGS)


def price_reference(spark: SparkSession, root: str) -> DataFrame:
    return pricing.price_reference(_t(spark, root), DEFAULT_SETTINGS)


# Sales reports.
def served_invoice(spark: SparkSession, root: str) -> DataFrame:
    return sales.served_invoice(_t(spark, root), DEFAULT_SETTINGS)


def net_invoiced(spark: SparkSession, root: str) -> DataFrame:
    return sales.net_invoiced(_t(spark, root), DEFAULT_SETTINGS)


def sales_orders(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_orders(_t(spark, root), DEFAULT_SETTINGS)


def unique_price_net_invoiced(spark: SparkSession, root: str) -> DataFrame:
    return sales.unique_price_net_invoiced(_t(spark, root), DEFAULT_SETTINGS)


def report_totals(spark: SparkSession, root: str) -> DataFrame:
    return sales.report_totals(_t(spark, root), DEFAULT_SETTINGS)


def net_sellout(spark: SparkSession, root: str) -> DataFrame:
    return sellout.net_sellout(_t(spark, root), DEFAULT_SETTINGS)


def report_preview(spark: SparkSession, root: str) -> DataFrame:
    return sellout.report_preview(_t(spark, root), DEFAULT_SETTINGS)


# Customer master data.
def customer_master_list(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_master_list(_t(spark, root), DEFAULT_SETTINGS)


def customer_list_filled_counts(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_list_filled_counts(_t(spark, root), DEFAULT_SETTINGS)


def route_coverage_fields(spark: SparkSession, root: str) -> DataFrame:
    return customers.route_coverage_fields(_t(spark, root))


def customers_missing_lookups(spark: SparkSession, root: str) -> DataFrame:
    return customers.customers_missing_lookups(_t(spark, root))


def customer_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_code_conflicts(_t(spark, root))


def customer_history_versions(spark: SparkSession, root: str) -> DataFrame:
    return customers.update_customer_history(_t(spark, root).customers, _published(spark, root, "customer_history"))


def first_purchase_lag(spark: SparkSession, root: str) -> DataFrame:
    return customers.first_purchase_lag(_t(spark, root), DEFAULT_SETTINGS)


def inactive_routed_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.inactive_routed_customers(_t(spark, root), DEFAULT_SETTINGS)


def duplicate_customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.duplicate_customer_accounts(_t(spark, root))


def route_strike_rate(spark: SparkSession, root: str) -> DataFrame:
    return customers.route_strike_rate(_t(spark, root), DEFAULT_SETTINGS)


# Product categories.
def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return categories.product_catalog(_t(spark, root), DEFAULT_SETTINGS)


def missing_categories(spark: SparkSession, root: str) -> DataFrame:
    """The category work list, published under the report date (the latest invoice date)."""
    t = _t(spark, root)
    report_date = runs.latest_invoice_date(t)
    path = partition_path(_published(spark, root, "category_work_list"), "report_date", report_date)
    return publish(categories.missing_categories(t, DEFAULT_SETTINGS), path)


def suggested_categories(spark: SparkSession, root: str) -> DataFrame:
    return categories.suggested_categories(_t(spark, root), DEFAULT_SETTINGS)


def category_choices(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_choices(_t(spark, root))


def category_fanout_products(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_fanout_products(_t(spark, root), DEFAULT_SETTINGS)


# Batch files and the correction log.
def consolidate_corrections(spark: SparkSession, root: str) -> DataFrame:
    """The clerks' logs stacked and written as one combined log."""
    combined = consolidation.consolidate_corrections(_t(spark, root))
    return publish(combined, _published(spark, root, "combined_corrections"))


def flagged_duplicate_corrections(spark: SparkSession, root: str) -> DataFrame:
    return consolidation.flagged_duplicate_corrections(_t(spark, root))


def correction_log_counts(spark: SparkSession, root: str) -> DataFrame:
    return consolidation.correction_log_counts(_t(spark, root))


def consolidate_receipts(spark: SparkSession, root: str) -> DataFrame:
    """The goods-receipt batches stacked and written as one combined list."""
    combined = consolidation.consolidate_receipts(_t(spark, root))
    return publish(combined, _published(spark, root, "combined_receipts"))


def pending_receipts(spark: SparkSession, root: str) -> DataFrame:
    return consolidation.pending_receipts(_t(spark, root))


# Data quality.
def late_exported_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_exported_lines(_t(spark, root))


def tax_line_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.tax_line_reconciliation(_t(spark, root), DEFAULT_SETTINGS)


def price_deviation_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.price_deviation_lines(_t(spark, root), DEFAULT_SETTINGS)


def invoice_amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    return quality.invoice_amount_outliers(_t(spark, root), DEFAULT_SETTINGS)


def correction_impact(spark: SparkSession, root: str) -> DataFrame:
    return quality.correction_impact(_t(spark, root), DEFAULT_SETTINGS)


def unmatched_corrections(spark: SparkSession, root: str) -> DataFrame:
    return quality.unmatched_corrections(_t(spark, root), DEFAULT_SETTINGS)


def calendar_dropped_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.calendar_dropped_lines(_t(spark, root), DEFAULT_SETTINGS)


def duplicate_export_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_export_rows(_t(spark, root))


def export_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.export_column_profile(_t(spark, root))


def facility_stock_condition(spark: SparkSession, root: str) -> DataFrame:
    return quality.facility_stock_condition(_t(spark, root))


def invoices_without_order(spark: SparkSession, root: str) -> DataFrame:
    return quality.invoices_without_order(_t(spark, root), DEFAULT_SETTINGS)


def unserved_invoiced_orders(spark: SparkSession, root: str) -> DataFrame:
    return quality.unserved_invoiced_orders(_t(spark, root), DEFAULT_SETTINGS)


def order_fulfilment(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_fulfilment(_t(spark, root), DEFAULT_SETTINGS)


def vat_breakdown_daily(spark: SparkSession, root: str) -> DataFrame:
    return quality.vat_breakdown_daily(_t(spark, root), DEFAULT_SETTINGS)


# What was known, bought or in force on an earlier day.
def return_source_invoices(spark: SparkSession, root: str) -> DataFrame:
    return history.return_source_invoices(_t(spark, root), DEFAULT_SETTINGS)


def sales_credit_at_sale(spark: SparkSession, root: str) -> DataFrame:
    return history.sales_credit_at_sale(_t(spark, root), DEFAULT_SETTINGS)


def restated_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return history.restated_daily_sales(_t(spark, root), DEFAULT_SETTINGS)


def month_end_bridge(spark: SparkSession, root: str) -> DataFrame:
    return bridge.month_end_bridge(_t(spark, root), DEFAULT_SETTINGS)


# Sales analyses.
def branch_daily_flash(spark: SparkSession, root: str) -> DataFrame:
    return analysis.branch_daily_flash(_t(spark, root), DEFAULT_SETTINGS)


def weekly_sales_by_supervisor(spark: SparkSession, root: str) -> DataFrame:
    return analysis.weekly_sales_by_supervisor(_t(spark, root), DEFAULT_SETTINGS)


def sales_by_category_week(spark: SparkSession, root: str) -> DataFrame:
    return analysis.sales_by_category_week(_t(spark, root), DEFAULT_SETTINGS)


def top_customers_by_branch(spark: SparkSession, root: str) -> DataFrame:
    return analysis.top_customers_by_branch(_t(spark, root), DEFAULT_SETTINGS)


def top_products_by_volume(spark: SparkSession, root: str) -> DataFrame:
    return analysis.top_products_by_volume(_t(spark, root), DEFAULT_SETTINGS)


def return_rate_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return analysis.return_rate_by_customer(_t(spark, root), DEFAULT_SETTINGS)


def bad_stock_share_by_product(spark: SparkSession, root: str) -> DataFrame:
    return analysis.bad_stock_share_by_product(_t(spark, root), DEFAULT_SETTINGS)


def rep_productivity_week(spark: SparkSession, root: str) -> DataFrame:
    return analysis.rep_productivity_week(_t(spark, root), DEFAULT_SETTINGS)


def month_to_date_vs_prior(spark: SparkSession, root: str) -> DataFrame:
    return analysis.month_to_date_vs_prior(_t(spark, root), DEFAULT_SETTINGS)


def running_mtd_by_branch(spark: SparkSession, root: str) -> DataFrame:
    return analysis.running_mtd_by_branch(_t(spark, root), DEFAULT_SETTINGS)


def week_over_week_category(spark: SparkSession, root: str) -> DataFrame:
    return analysis.week_over_week_category(_t(spark, root), DEFAULT_SETTINGS)


def rolling_four_week_customer(spark: SparkSession, root: str) -> DataFrame:
    return analysis.rolling_four_week_customer(_t(spark, root), DEFAULT_SETTINGS)


def sales_rollup_branch_category_week(spark: SparkSession, root: str) -> DataFrame:
    return analysis.sales_rollup_branch_category_week(_t(spark, root), DEFAULT_SETTINGS)


def abc_product_classes(spark: SparkSession, root: str) -> DataFrame:
    return analysis.abc_product_classes(_t(spark, root), DEFAULT_SETTINGS)


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return analysis.customer_rfm_scores(_t(spark, root), DEFAULT_SETTINGS)


def basket_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    return analysis.basket_pair_counts(_t(spark, root), DEFAULT_SETTINGS)


def frequent_product_sets(spark: SparkSession, root: str) -> DataFrame:
    return analysis.frequent_product_sets(_t(spark, root), DEFAULT_SETTINGS)


def product_reach_month(spark: SparkSession, root: str) -> DataFrame:
    return analysis.product_reach_month(_t(spark, root), DEFAULT_SETTINGS)


def sellout_by_customer_month(spark: SparkSession, root: str) -> DataFrame:
    return analysis.sellout_by_customer_month(_t(spark, root), DEFAULT_SETTINGS)


def approx_distinct_customers_per_product(spark: SparkSession, root: str) -> DataFrame:
    return analysis.approx_distinct_customers_per_product(_t(spark, root), DEFAULT_SETTINGS)


def approx_invoice_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analysis.approx_invoice_value_quantiles(_t(spark, root), DEFAULT_SETTINGS)


def customer_clusters(spark: SparkSession, root: str) -> DataFrame:
    return analysis.customer_clusters(_t(spark, root), DEFAULT_SETTINGS)


def report_period_labels(spark: SparkSession, root: str) -> DataFrame:
    return periods.report_period_labels(_t(spark, root))


# Scheduled runs. Output goes under the session's shared state folder (spark.checkpoint.dir).
def daily_close(spark: SparkSession, root: str) -> DataFrame:
    """Daily close for the latest invoice date of the exports under ``root``."""
    return runs.daily_close(_t(spark, root), DEFAULT_SETTINGS, None, _published(spark, root, "daily"))


def month_end_close(spark: SparkSession, root: str) -> DataFrame:
    """Month-end close for the month of the latest invoice date."""
    return runs.month_end_close(_t(spark, root), None, _published(spark, root, "month_end"))


def backfill_daily_reports(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the sales reports of every report date that has exports under ``root``."""
    return backfill.backfill_daily_reports(_t(spark, root), _published(spark, root, "backfill"))


def publish_sales_reports(spark: SparkSession, root: str) -> DataFrame:
    """Publish the three sales reports as files under the latest invoice date."""
    t = _t(spark, root)
    return exports.publish_sales_reports(t, runs.latest_invoice_date(t), _published(spark, root, "report_files"))


def land_export_tables(spark: SparkSession, root: str) -> DataFrame:
    """Land the exports under the latest invoice date, quarantining incomplete rows."""
    t = _t(spark, root)
    return landing.land_export_tables(t, runs.latest_invoice_date(t), _published(spark, root, "landing"))


# Forecasts and scores.
def product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.product_demand_forecast(_t(spark, root), DEFAULT_SETTINGS)


def customer_churn_model(spark: SparkSession, root: str) -> DataFrame:
    return forecast.customer_churn_model(_t(spark, root), DEFAULT_SETTINGS)
