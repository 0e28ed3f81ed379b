"""Each job against reference SQL run by DuckDB over the same tables.

The SQL states the result independently of the DataFrame code; rows are compared as
multisets (order-insensitive), money to six decimals and doubles to nine digits.
"""

import pytest

from conftest import data_dir
from compare import assert_same
from salesmart import jobs
from salesmart.plans import (
    analysis, bridge, categories, consolidation, customers, history, periods, prepare, pricing, profile, quality, runs, sales, sellout,
)
from salesmart.sources import landing

CASES = {
    "prepared_invoices": (jobs.prepared_invoices, prepare.PREPARED_INVOICES_SQL),
    "return_stock_pivot": (jobs.return_stock_pivot, prepare.RETURN_STOCK_PIVOT_SQL),
    "affected_order_keys": (jobs.affected_order_keys, prepare.AFFECTED_ORDER_KEYS_SQL),
    "prepared_orders": (jobs.prepared_orders, prepare.PREPARED_ORDERS_SQL),
    "standard_price_list": (jobs.standard_price_list, pricing.STANDARD_PRICE_LIST_SQL),
    "van_price_list": (jobs.van_price_list, pricing.VAN_PRICE_LIST_SQL),
    "price_reference": (jobs.price_reference, pricing.PRICE_REFERENCE_SQL),
    "served_invoice": (jobs.served_invoice, sales.SERVED_INVOICE_SQL),
    "sales_orders": (jobs.sales_orders, sales.SALES_ORDERS_SQL),
    "net_invoiced": (jobs.net_invoiced, sales.NET_INVOICED_SQL),
    "unique_price_net_invoiced": (jobs.unique_price_net_invoiced, sales.UNIQUE_PRICE_NET_INVOICED_SQL),
    "report_totals": (jobs.report_totals, sales.REPORT_TOTALS_SQL),
    "net_sellout": (jobs.net_sellout, sellout.NET_SELLOUT_SQL),
    "report_preview": (jobs.report_preview, sellout.REPORT_PREVIEW_SQL),
    "route_coverage_fields": (jobs.route_coverage_fields, customers.ROUTE_COVERAGE_FIELDS_SQL),
    "customer_master_list": (jobs.customer_master_list, customers.CUSTOMER_MASTER_LIST_SQL),
    "customer_list_filled_counts": (jobs.customer_list_filled_counts, customers.CUSTOMER_LIST_FILLED_COUNTS_SQL),
    "customers_missing_lookups": (jobs.customers_missing_lookups, customers.CUSTOMERS_MISSING_LOOKUPS_SQL),
    "customer_code_conflicts": (jobs.customer_code_conflicts, customers.CUSTOMER_CODE_CONFLICTS_SQL),
    "customer_history_versions": (jobs.customer_history_versions, customers.CUSTOMER_HISTORY_VERSIONS_SQL),
    "first_purchase_lag": (jobs.first_purchase_lag, customers.FIRST_PURCHASE_LAG_SQL),
    "inactive_routed_customers": (jobs.inactive_routed_customers, customers.INACTIVE_ROUTED_CUSTOMERS_SQL),
    "route_strike_rate": (jobs.route_strike_rate, customers.ROUTE_STRIKE_RATE_SQL),
    "product_catalog": (jobs.product_catalog, categories.PRODUCT_CATALOG_SQL),
    "missing_categories": (jobs.missing_categories, categories.MISSING_CATEGORIES_SQL),
    "category_choices": (jobs.category_choices, categories.CATEGORY_CHOICES_SQL),
    "category_fanout_products": (jobs.category_fanout_products, categories.CATEGORY_FANOUT_PRODUCTS_SQL),
    "consolidate_corrections": (jobs.consolidate_corrections, consolidation.CONSOLIDATE_CORRECTIONS_SQL),
    "flagged_duplicate_corrections": (jobs.flagged_duplicate_corrections, consolidation.FLAGGED_DUPLICATE_CORRECTIONS_SQL),
    "correction_log_counts": (jobs.correction_log_counts, consolidation.CORRECTION_LOG_COUNTS_SQL),
    "consolidate_receipts": (jobs.consolidate_receipts, consolidation.CONSOLIDATE_RECEIPTS_SQL),
    "pending_receipts": (jobs.pending_receipts, consolidation.PENDING_RECEIPTS_SQL),
    "late_exported_lines": (jobs.late_exported_lines, quality.LATE_EXPORTED_LINES_SQL),
    "tax_line_reconciliation": (jobs.tax_line_reconciliation, quality.TAX_LINE_RECONCILIATION_SQL),
    "price_deviation_lines": (jobs.price_deviation_lines, quality.PRICE_DEVIATION_LINES_SQL),
    "invoice_amount_outliers": (jobs.invoice_amount_outliers, quality.INVOICE_AMOUNT_OUTLIERS_SQL),
    "correction_impact": (jobs.correction_impact, quality.CORRECTION_IMPACT_SQL),
    "unmatched_corrections": (jobs.unmatched_corrections, quality.UNMATCHED_CORRECTIONS_SQL),
    "calendar_dropped_lines": (jobs.calendar_dropped_lines, quality.CALENDAR_DROPPED_LINES_SQL),
    "duplicate_export_rows": (jobs.duplicate_export_rows, quality.DUPLICATE_EXPORT_ROWS_SQL),
    "facility_stock_condition": (jobs.facility_stock_condition, quality.FACILITY_STOCK_CONDITION_SQL),
    "invoices_without_order": (jobs.invoices_without_order, quality.INVOICES_WITHOUT_ORDER_SQL),
    "unserved_invoiced_orders": (jobs.unserved_invoiced_orders, quality.UNSERVED_INVOICED_ORDERS_SQL),
    "order_fulfilment": (jobs.order_fulfilment, quality.ORDER_FULFILMENT_SQL),
    "vat_breakdown_daily": (jobs.vat_breakdown_daily, quality.VAT_BREAKDOWN_DAILY_SQL),
    "branch_daily_flash": (jobs.branch_daily_flash, analysis.BRANCH_DAILY_FLASH_SQL),
    "weekly_sales_by_supervisor": (jobs.weekly_sales_by_supervisor, analysis.WEEKLY_SALES_BY_SUPERVISOR_SQL),
    "sales_by_category_week": (jobs.sales_by_category_week, analysis.SALES_BY_CATEGORY_WEEK_SQL),
    "top_customers_by_branch": (jobs.top_customers_by_branch, analysis.TOP_CUSTOMERS_BY_BRANCH_SQL),
    "top_products_by_volume": (jobs.top_products_by_volume, analysis.TOP_PRODUCTS_BY_VOLUME_SQL),
    "return_rate_by_customer": (jobs.return_rate_by_customer, analysis.RETURN_RATE_BY_CUSTOMER_SQL),
    "bad_stock_share_by_product": (jobs.bad_stock_share_by_product, analysis.BAD_STOCK_SHARE_BY_PRODUCT_SQL),
    "rep_productivity_week": (jobs.rep_productivity_week, analysis.REP_PRODUCTIVITY_WEEK_SQL),
    "month_to_date_vs_prior": (jobs.month_to_date_vs_prior, analysis.MONTH_TO_DATE_VS_PRIOR_SQL),
    "running_mtd_by_branch": (jobs.running_mtd_by_branch, analysis.RUNNING_MTD_BY_BRANCH_SQL),
    "week_over_week_category": (jobs.week_over_week_category, analysis.WEEK_OVER_WEEK_CATEGORY_SQL),
    "rolling_four_week_customer": (jobs.rolling_four_week_customer, analysis.ROLLING_FOUR_WEEK_CUSTOMER_SQL),
    "sales_rollup_branch_category_week": (jobs.sales_rollup_branch_category_week, analysis.SALES_ROLLUP_BRANCH_CATEGORY_WEEK_SQL),
    "abc_product_classes": (jobs.abc_product_classes, analysis.ABC_PRODUCT_CLASSES_SQL),
    "customer_rfm_scores": (jobs.customer_rfm_scores, analysis.CUSTOMER_RFM_SCORES_SQL),
    "basket_pair_counts": (jobs.basket_pair_counts, analysis.BASKET_PAIR_COUNTS_SQL),
    "product_reach_month": (jobs.product_reach_month, analysis.PRODUCT_REACH_MONTH_SQL),
    "sellout_by_customer_month": (jobs.sellout_by_customer_month, analysis.SELLOUT_BY_CUSTOMER_MONTH_SQL),
    "report_period_labels": (jobs.report_period_labels, periods.REPORT_PERIOD_LABELS_SQL),
    "daily_close": (jobs.daily_close, runs.DAILY_CLOSE_SQL),
    "return_source_invoices": (jobs.return_source_invoices, history.RETURN_SOURCE_INVOICES_SQL),
    "sales_credit_at_sale": (jobs.sales_credit_at_sale, history.SALES_CREDIT_AT_SALE_SQL),
    "restated_daily_sales": (jobs.restated_daily_sales, history.RESTATED_DAILY_SALES_SQL),
    "month_end_bridge": (jobs.month_end_bridge, bridge.MONTH_END_BRIDGE_SQL),
    "suggested_categories": (jobs.suggested_categories, categories.SUGGESTED_CATEGORIES_SQL),
    "export_column_profile": (jobs.export_column_profile, profile.EXPORT_COLUMN_PROFILE_SQL),
    "land_export_tables": (jobs.land_export_tables, landing.LAND_EXPORT_TABLES_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, dataset):
    job, sql = CASES[name]
    root = str(data_dir() / dataset)
    assert_same(job(spark, root), root, sql)
