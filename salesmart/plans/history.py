"""Looking back: what was known, bought or in force on an earlier day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.config import DEFAULT_SETTINGS, ReportSettings
from salesmart.functions.expressions import document_key, month_start, strip_legacy, written_date
from salesmart.operators.asof import as_of_join
from salesmart.plans.customers import CUSTOMER_HISTORY_VERSIONS_SQL, customer_history_versions
from salesmart.plans.prepare import PREPARED_INVOICES_CTE, goods_lines, kept_returns, prepare_invoices
from salesmart.schemas import SUMMED_MONEY
from salesmart.sources.tables import Tables


def return_source_invoices(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every return line with the customer's latest purchase of the product up to that day.

    Returns without one are goods the customer never bought. Lines withdrawn by the correction
    log don't take part on either side, and a legacy product code counts as its current one. Of
    several invoices of a day the last number is taken. A line exported twice appears once.
    """
    code = strip_legacy("product_code", cfg.legacy_marker)
    returns = kept_returns(t, cfg).dropDuplicates(["source_file", "source_row"]).select(
        "source_file", "source_row", "return_no", "return_date", "customer_code", "product_code", "quantity",
        code.alias("_code"), F.col("return_date").alias("_day"))
    purchases = prepare_invoices(t, cfg).select(
        "customer_code", code.alias("_code"), F.col("invoice_date").alias("_day"), F.struct("invoice_date", "invoice_no").alias("_purchase"))
    traced = as_of_join(returns, purchases, ["customer_code", "_code"], "_day", "_purchase")
    return traced.select(
        "source_file", "source_row", "return_no", "return_date", "customer_code", "product_code", "quantity",
        "_purchase.invoice_no", "_purchase.invoice_date",
        F.datediff("return_date", "_purchase.invoice_date").alias("days_since_purchase"))


def sales_credit_at_sale(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Served value per month, sales rep and customer class, credited as the customer master stood
    on the day of the sale and as it stands now.

    A customer without a version on that day, or at all, is credited to no rep and no class.
    """
    owner = F.struct("version", "rep_id", "classification")
    versions = customer_history_versions(t).select("customer_code", "is_current", F.col("valid_from").alias("day"), owner.alias("then"))
    current = versions.where("is_current").select(F.col("customer_code").alias("_customer"), F.col("then").alias("now"))
    sales = prepare_invoices(t, cfg).groupBy("customer_code", F.col("invoice_date").alias("day")).agg(F.sum("amount").alias("amount"))
    owned = as_of_join(sales, versions, ["customer_code"], "day", "then").join(current, F.col("customer_code") == F.col("_customer"), "left")
    credit = lambda by, at_sale, now: F.struct(
        F.col(f"{by}.rep_id").alias("rep_id"), F.col(f"{by}.classification").alias("classification"),
        at_sale.cast(SUMMED_MONEY).alias("value_at_sale"), now.cast(SUMMED_MONEY).alias("value_now"))
    amount, none = F.col("amount"), F.lit(0)
    credits = owned.select(month_start("day").alias("month"), F.inline(F.array(credit("then", amount, none), credit("now", none, amount))))
    return credits.groupBy("month", "rep_id", "classification").agg(
        *(F.sum(c).cast(SUMMED_MONEY).alias(c) for c in ("value_at_sale", "value_now")))


def restated_daily_sales(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each invoice date's served value as it was known, for every day on which it changed.

    A line adds its amount on the day it is exported and takes it back on the day the log first
    names it as wrong. A line logged no later than it was exported never counts. The last row
    of an invoice date is what the reports show now.
    """
    # Lines are summed per document key first; those without a key can't be logged.
    lines = goods_lines(t.invoice_lines, cfg).groupBy(
        "invoice_date", written_date("exported_at").alias("since"), document_key("invoice_no", "product_code").alias("key")
    ).agg(F.sum(F.coalesce("amount", F.lit(0))).alias("amount"), F.count(F.lit(1)).alias("lines"))
    log = t.corrections.where("invoice_key is not null").groupBy(F.col("invoice_key").alias("_key")).agg(
        F.min(written_date("logged_at")).alias("until"))
    counted = lines.join(log, F.col("key") == F.col("_key"), "left").where("until is null or until > since")
    event = lambda day, sign: F.struct(
        F.col(day).alias("known_on"), (sign * F.col("amount")).cast(SUMMED_MONEY).alias("value_change"), (sign * F.col("lines")).alias("line_change"))
    changes = counted.select("invoice_date", F.inline(F.array(event("since", F.lit(1)), event("until", F.lit(-1))))).where("known_on is not null")
    days = changes.groupBy("invoice_date", "known_on").agg(
        F.sum("value_change").cast(SUMMED_MONEY).alias("value_change"), F.sum("line_change").alias("line_change"))
    so_far = Window.partitionBy("invoice_date").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "invoice_date", "known_on", F.sum("value_change").over(so_far).cast(SUMMED_MONEY).alias("served_value"), "value_change",
        F.sum("line_change").over(so_far).alias("line_count"))


# Reference SQL (DuckDB).
RETURN_SOURCE_INVOICES_SQL = f"""
WITH {PREPARED_INVOICES_CTE},
lines AS (
  SELECT DISTINCT r.source_file, r.source_row, r.return_no, r.return_date, r.customer_code, r.product_code, r.quantity
  FROM return_lines r
  WHERE NOT EXISTS (SELECT 1 FROM corrections c WHERE c.return_key = r.return_no || '_' || r.product_code)
)
SELECT l.*, p.invoice_no, p.invoice_date, CAST(l.return_date - p.invoice_date AS INTEGER) AS days_since_purchase
FROM lines l LEFT JOIN LATERAL (
  SELECT i.invoice_no, i.invoice_date FROM prepared_invoices i
  WHERE i.customer_code = l.customer_code AND i.invoice_date <= l.return_date
    AND replace(i.product_code, '_old', '') = replace(l.product_code, '_old', '')
  ORDER BY i.invoice_date DESC, i.invoice_no DESC LIMIT 1
) p ON TRUE"""

SALES_CREDIT_AT_SALE_SQL = f"""
WITH {PREPARED_INVOICES_CTE},
versions AS ({CUSTOMER_HISTORY_VERSIONS_SQL}),
credited AS (
  SELECT CAST(date_trunc('month', p.invoice_date) AS DATE) AS month, v.rep_id, v.classification, p.amount AS value_at_sale, 0 AS value_now
  FROM prepared_invoices p LEFT JOIN versions v ON v.customer_code = p.customer_code
    AND v.valid_from <= p.invoice_date AND (v.valid_to IS NULL OR v.valid_to > p.invoice_date)
  UNION ALL
  SELECT CAST(date_trunc('month', p.invoice_date) AS DATE), v.rep_id, v.classification, 0, p.amount
  FROM prepared_invoices p LEFT JOIN versions v ON v.customer_code = p.customer_code AND v.is_current
)
SELECT month, rep_id, classification, CAST(SUM(value_at_sale) AS DECIMAL(38,4)) AS value_at_sale, CAST(SUM(value_now) AS DECIMAL(38,4)) AS value_now
FROM credited GROUP BY month, rep_id, classification"""

RESTATED_DAILY_SALES_SQL = """
WITH lines AS (
  SELECT i.invoice_date, COALESCE(i.amount, 0) AS amount, CAST(i.exported_at AS DATE) AS since,
         (SELECT MIN(CAST(c.logged_at AS DATE)) FROM corrections c WHERE c.invoice_key = i.invoice_no || '_' || i.product_code) AS until
  FROM invoice_lines i WHERE i.item_type IS DISTINCT FROM 'ITM_SALES_TAX'
),
counted AS (SELECT * FROM lines WHERE until IS NULL OR until > since),
days AS (SELECT invoice_date, since AS known_on FROM counted UNION SELECT invoice_date, until FROM counted WHERE until IS NOT NULL),
totals AS (
  SELECT d.invoice_date, d.known_on,
         COALESCE(SUM(c.amount) FILTER (WHERE c.since <= d.known_on AND (c.until IS NULL OR c.until > d.known_on)), 0) AS served_value,
         COUNT(*) FILTER (WHERE c.since <= d.known_on AND (c.until IS NULL OR c.until > d.known_on)) AS line_count
  FROM days d JOIN counted c ON c.invoice_date = d.invoice_date GROUP BY d.invoice_date, d.known_on
)
SELECT invoice_date, known_on, CAST(served_value AS DECIMAL(38,4)) AS served_value,
       CAST(served_value - COALESCE(LAG(served_value) OVER (PARTITION BY invoice_date ORDER BY known_on), 0) AS DECIMAL(38,4)) AS value_change,
       line_count
FROM totals"""
