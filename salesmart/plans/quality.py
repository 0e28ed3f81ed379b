"""Data-quality checks on the exports and the correction log.

Each check answers a question a billing clerk or analyst asks before trusting the reports:
which lines came late, which documents the log withdraws, which log keys match nothing,
which lines the calendar drops, which rows arrived twice, which prices look wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.config import DEFAULT_SETTINGS, ReportSettings
from salesmart.functions.expressions import document_key, is_not, stock_condition, strip_legacy, with_vat
from salesmart.plans.prepare import (
    PREPARED_INVOICES_CTE,
    PREPARED_ORDERS_CTE,
    RETURN_STOCK_PIVOT_CTE,
    goods_lines,
    prepare_invoices,
    prepare_orders,
    return_stock_pivot,
)
from salesmart.plans.pricing import STANDARD_PRICE_LIST_CTE, standard_price_list
from salesmart.schemas import REPORT_MONEY, SUMMED_MONEY
from salesmart.sources.tables import Tables

EXPORT_TABLES = ("invoice_lines", "return_lines", "order_lines")


def late_exported_lines(t: Tables, max_lag: int = 2) -> DataFrame:
    """Invoice lines exported more than ``max_lag`` days after their invoice date, counted
    per invoice date and export date (tax lines and repeats included)."""
    lines = t.invoice_lines.select(
        "invoice_date", "invoice_no", F.to_date(F.to_utc_timestamp("exported_at", F.current_timezone())).alias("export_date")
    ).withColumn("lag_days", F.datediff("export_date", "invoice_date").cast("int"))
    return (
        lines.where(F.col("lag_days") > max_lag)
        .groupBy("invoice_date", "export_date")
        .agg(
            F.first("lag_days").alias("lag_days"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("invoice_no").alias("invoices"),
        )
    )


def tax_line_reconciliation(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per invoice: sales-tax lines against the tax implied by its VAT-inclusive goods lines."""
    amount = F.coalesce(F.col("amount"), F.lit(0))
    is_tax = F.col("item_type").eqNullSafe(F.lit(cfg.tax_item_type))
    zero = F.lit(0).cast("decimal(18,4)")
    sums = (
        t.invoice_lines.where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            F.sum(F.when(~is_tax, amount).otherwise(zero)).cast(SUMMED_MONEY).alias("goods_amount"),
            F.sum(F.when(is_tax, amount).otherwise(zero)).cast(SUMMED_MONEY).alias("tax_amount"),
        )
    )
    # goods x 12 / 112 for a 12% rate: the tax share of a VAT-inclusive amount.
    expected = F.col("goods_amount").cast("double") * float(cfg.vat_rate * 100) / float(cfg.vat_factor * 100)
    return sums.withColumn("expected_tax", expected).withColumn(
        "difference", F.col("tax_amount").cast("double") - F.col("expected_tax")
    )


def list_unit_prices(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per product code, the M0 unit prices of its row with the greatest description."""
    return standard_price_list(t, cfg).groupBy(F.col("product_code").alias("_list_code")).agg(
        F.max_by(F.struct("case_price", "subcase_price", "piece_price"), "description").alias("_p")
    )


def price_deviation_lines(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, limit: float = 0.10) -> DataFrame:
    """Invoice lines whose VAT-inclusive unit price is more than ``limit`` away from the
    list-M0 price of their unit (codes stripped of the legacy marker)."""
    lines = goods_lines(t.invoice_lines, cfg).where(
        F.col("amount").isNotNull() & (F.col("quantity") != 0)
    ).withColumn("product_code", strip_legacy("product_code", cfg.legacy_marker))
    joined = lines.join(list_unit_prices(t, cfg), F.col("product_code") == F.col("_list_code"), "inner")
    list_price = (
        F.when(F.col("uom") == "Case", F.col("_p.case_price"))
        .when(F.col("uom") == "Subcase", F.col("_p.subcase_price"))
        .when(F.col("uom") == "Piece", F.col("_p.piece_price"))
    ).cast("double")
    rows = joined.select(
        "source_file", "source_row", "invoice_no", "product_code", "uom",
        (F.col("amount").cast("double") / F.col("quantity").cast("double")).alias("unit_price"),
        list_price.alias("list_price"),
    ).where(F.col("list_price").isNotNull() & (F.col("list_price") != 0))
    rows = rows.withColumn("deviation", F.col("unit_price") / F.col("list_price") - 1)
    return rows.where(F.abs("deviation") > limit).distinct()


def invoice_amount_outliers(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, fence: float = 3.0) -> DataFrame:
    """Lines whose unit price lies beyond ``fence`` interquartile ranges of the usual range
    for the same product and unit (exact quartiles, linear interpolation).

    Quartiles come from the distinct unit prices of each group weighted by how many lines
    carry them, so the aggregation buffer holds one entry per distinct price, not per line.
    """
    lines = (
        goods_lines(t.invoice_lines, cfg)
        .where(
            F.col("amount").isNotNull() & F.col("product_code").isNotNull()
            & F.col("uom").isNotNull() & (F.col("quantity") != 0)
        )
        .distinct()
        .withColumn("unit_price", F.col("amount").cast("double") / F.col("quantity").cast("double"))
    )
    weights = lines.groupBy("product_code", "uom", "unit_price").agg(F.count(F.lit(1)).alias("_w"))
    bounds = (
        weights.groupBy(F.col("product_code").alias("_b_code"), F.col("uom").alias("_b_uom"))
        .agg(
            F.sum("_w").alias("_n"),
            F.percentile("unit_price", F.array(F.lit(0.25), F.lit(0.75)), F.col("_w")).alias("_q"),
        )
        .where(F.col("_n") >= 4)
        .select(
            "_b_code", "_b_uom",
            (F.col("_q")[0] - fence * (F.col("_q")[1] - F.col("_q")[0])).alias("low"),
            (F.col("_q")[1] + fence * (F.col("_q")[1] - F.col("_q")[0])).alias("high"),
        )
    )
    joined = lines.join(
        bounds, (F.col("product_code") == F.col("_b_code")) & (F.col("uom") == F.col("_b_uom")), "inner"
    )
    return joined.where((F.col("unit_price") < F.col("low")) | (F.col("unit_price") > F.col("high"))).select(
        "source_file", "source_row", "product_code", "uom", "unit_price", "low", "high"
    )


def _logged(t: Tables, column: str) -> DataFrame:
    return t.corrections.select(F.col(column).alias("_key")).where(F.col("_key").isNotNull()).distinct()


def correction_impact(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Lines and value the correction log withdraws, per document type and date."""
    inv = goods_lines(t.invoice_lines, cfg).join(
        _logged(t, "invoice_key"), document_key("invoice_no", "product_code") == F.col("_key"), "left_semi"
    ).select(
        F.lit("invoice").alias("doc_type"), F.col("invoice_date").alias("date"),
        F.coalesce(F.col("amount"), F.lit(0)).cast(REPORT_MONEY).alias("value"),
    )
    ret = t.return_lines.join(
        _logged(t, "return_key"), document_key("return_no", "product_code") == F.col("_key"), "left_semi"
    ).select(
        F.lit("return").alias("doc_type"), F.col("return_date").alias("date"),
        with_vat("amount", cfg.vat_factor).cast(REPORT_MONEY).alias("value"),
    )
    return (
        inv.unionByName(ret)
        .groupBy("doc_type", "date")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("value").cast(REPORT_MONEY).alias("value"))
    )


def unmatched_corrections(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Log keys matching no document line, with the number of log rows holding each."""
    inv_keys = goods_lines(t.invoice_lines, cfg).select(document_key("invoice_no", "product_code").alias("_doc"))
    ret_keys = t.return_lines.select(document_key("return_no", "product_code").alias("_doc"))

    def side(column: str, key_type: str, docs: DataFrame) -> DataFrame:
        entries = (
            t.corrections.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("entries"))
        )
        return entries.join(docs.distinct(), F.col("key_value") == F.col("_doc"), "left_anti").select(
            F.lit(key_type).alias("key_type"), "key_value", "entries"
        )

    return side("invoice_key", "invoice", inv_keys).unionByName(side("return_key", "return", ret_keys))


def calendar_dropped_lines(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Report lines dropped because their date is missing or not in the calendar."""
    inv = prepare_invoices(t, cfg).select(
        F.lit("invoice").alias("source"), F.col("invoice_date").alias("date"),
        F.col("amount").cast(REPORT_MONEY).alias("value"),
    )
    ret = return_stock_pivot(t, cfg).select(
        F.lit("return").alias("source"), F.col("return_date").alias("date"),
        (F.col("good_returns") + F.col("bad_returns")).cast(REPORT_MONEY).alias("value"),
    )
    orders = prepare_orders(t, cfg).select(
        F.lit("order").alias("source"), F.col("order_date").alias("date"), "value"
    )
    dates = t.calendar.select(F.col("date").alias("_cal_date"))
    dropped = inv.unionByName(ret).unionByName(orders).join(
        dates, F.col("date") == F.col("_cal_date"), "left_anti"
    )
    return dropped.groupBy("source", "date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("value").cast(REPORT_MONEY).alias("value")
    )


def duplicate_export_rows(t: Tables) -> DataFrame:
    """Export rows that arrived more than once, per table and position, with their copies.

    Rows of one file and sheet row are copies of each other, so only these two are read."""
    frames = []
    for name in EXPORT_TABLES:
        df = t[name]
        frames.append(
            df.groupBy("source_file", "source_row")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(name).alias("source"), "source_file", "source_row", "copies")
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def facility_stock_condition(t: Tables) -> DataFrame:
    """Each distinct return facility (missing included) with its stock condition and lines."""
    return (
        t.return_lines.groupBy("facility")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("facility", stock_condition("facility").alias("condition"), "lines")
    )


def invoices_without_order(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Invoices with a non-tax line whose order number is missing or unknown to the order export."""
    orders = t.order_lines.select(F.col("order_no").alias("_order")).where(F.col("_order").isNotNull()).distinct()
    orphan = goods_lines(t.invoice_lines, cfg).join(orders, F.col("order_no") == F.col("_order"), "left_anti")
    return orphan.groupBy("invoice_no").agg(
        F.min("invoice_date").alias("invoice_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.coalesce(F.col("amount"), F.lit(0))).cast(SUMMED_MONEY).alias("amount"),
    )


def _invoiced_keys(t: Tables, cfg: ReportSettings) -> DataFrame:
    return goods_lines(t.invoice_lines, cfg).select(
        F.col("order_no").alias("_i_order"), F.col("product_code").alias("_i_code")
    )


def unserved_invoiced_orders(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Order lines marked invoiced with no invoice line of the same order and product."""
    orders = t.order_lines.where(
        (F.col("status") == F.lit(cfg.order_status)) & F.col("order_no").isNotNull() & F.col("product_code").isNotNull()
    )
    keys = _invoiced_keys(t, cfg).distinct()
    unserved = orders.join(
        keys, (F.col("order_no") == F.col("_i_order")) & (F.col("product_code") == F.col("_i_code")), "left_anti"
    )
    return unserved.groupBy("order_no", "product_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(with_vat("amount", cfg.vat_factor)).cast(REPORT_MONEY).alias("value"),
        F.min("order_date").alias("first_date"),
    )


def order_fulfilment(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Ordered (with VAT, cancelled lines left out) against invoiced value per order and product."""
    ordered = (
        t.order_lines.where(
            is_not("status", "Cancelled")
            & F.col("order_no").isNotNull() & F.col("product_code").isNotNull()
        )
        .groupBy("order_no", "product_code")
        .agg(F.sum(with_vat("amount", cfg.vat_factor)).cast(REPORT_MONEY).alias("ordered"))
    )
    invoiced = (
        goods_lines(t.invoice_lines, cfg)
        .groupBy(F.col("order_no").alias("_i_order"), F.col("product_code").alias("_i_code"))
        .agg(F.sum(F.coalesce(F.col("amount"), F.lit(0))).alias("_invoiced"))
    )
    rows = ordered.join(
        invoiced, (F.col("order_no") == F.col("_i_order")) & (F.col("product_code") == F.col("_i_code")), "left"
    )
    return rows.select(
        "order_no", "product_code", "ordered",
        F.coalesce(F.col("_invoiced"), F.lit(0)).cast(SUMMED_MONEY).alias("invoiced"),
    ).withColumn(
        "fill_rate",
        F.when(F.col("ordered") == 0, F.lit(None).cast("double")).otherwise(
            F.col("invoiced").cast("double") / F.col("ordered").cast("double")
        ),
    )


def vat_breakdown_daily(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily gross invoiced value split into value before VAT and VAT."""
    factor = float(cfg.vat_factor)
    return (
        prepare_invoices(t, cfg)
        .groupBy("invoice_date")
        .agg(F.sum("amount").cast(SUMMED_MONEY).alias("gross"), F.count(F.lit(1)).alias("lines"))
        .withColumn("net_of_vat", F.col("gross").cast("double") / factor)
        .withColumn("vat", F.col("gross").cast("double") - F.col("net_of_vat"))
        .select("invoice_date", "gross", "net_of_vat", "vat", "lines")
    )


# Reference SQL (DuckDB) for the quality checks.
_GOODS = "item_type IS DISTINCT FROM 'ITM_SALES_TAX'"

LATE_EXPORTED_LINES_SQL = """
SELECT invoice_date, CAST(exported_at AS DATE) AS export_date,
       CAST(CAST(exported_at AS DATE) - invoice_date AS INTEGER) AS lag_days,
       COUNT(*) AS lines, COUNT(DISTINCT invoice_no) AS invoices
FROM invoice_lines
WHERE CAST(exported_at AS DATE) - invoice_date > 2
GROUP BY 1, 2, 3"""

TAX_LINE_RECONCILIATION_SQL = f"""
SELECT invoice_no, goods_amount, tax_amount,
       CAST(goods_amount AS DOUBLE) * 12 / 112 AS expected_tax,
       CAST(tax_amount AS DOUBLE) - CAST(goods_amount AS DOUBLE) * 12 / 112 AS difference
FROM (SELECT invoice_no,
             CAST(COALESCE(SUM(COALESCE(amount, 0)) FILTER (WHERE {_GOODS}), 0) AS DECIMAL(38,4)) AS goods_amount,
             CAST(COALESCE(SUM(COALESCE(amount, 0)) FILTER (WHERE item_type = 'ITM_SALES_TAX'), 0) AS DECIMAL(38,4)) AS tax_amount
      FROM invoice_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no)"""

PRICE_DEVIATION_LINES_SQL = f"""WITH {STANDARD_PRICE_LIST_CTE},
lp AS (SELECT product_code, arg_max(case_price, description) AS c, arg_max(subcase_price, description) AS s,
              arg_max(piece_price, description) AS p
       FROM standard_price_list GROUP BY product_code),
l AS (
  SELECT i.source_file, i.source_row, i.invoice_no, replace(i.product_code, '_old', '') AS product_code, i.uom,
         CAST(i.amount AS DOUBLE) / CAST(i.quantity AS DOUBLE) AS unit_price,
         CAST(CASE i.uom WHEN 'Case' THEN lp.c WHEN 'Subcase' THEN lp.s WHEN 'Piece' THEN lp.p END AS DOUBLE) AS list_price
  FROM invoice_lines i JOIN lp ON lp.product_code = replace(i.product_code, '_old', '')
  WHERE i.{_GOODS} AND i.amount IS NOT NULL AND i.quantity <> 0
)
SELECT DISTINCT *, unit_price / list_price - 1 AS deviation FROM l
WHERE list_price IS NOT NULL AND list_price <> 0 AND abs(unit_price / list_price - 1) > 0.10"""

INVOICE_AMOUNT_OUTLIERS_SQL = f"""
WITH l AS (
  SELECT DISTINCT * FROM invoice_lines
  WHERE {_GOODS} AND amount IS NOT NULL AND product_code IS NOT NULL AND uom IS NOT NULL AND quantity <> 0
), u AS (SELECT *, CAST(amount AS DOUBLE) / CAST(quantity AS DOUBLE) AS unit_price FROM l),
b AS (SELECT product_code, uom, quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3
      FROM u GROUP BY product_code, uom HAVING COUNT(*) >= 4)
SELECT u.source_file, u.source_row, u.product_code, u.uom, u.unit_price,
       b.q1 - 3 * (b.q3 - b.q1) AS low, b.q3 + 3 * (b.q3 - b.q1) AS high
FROM u JOIN b ON b.product_code = u.product_code AND b.uom = u.uom
WHERE u.unit_price < b.q1 - 3 * (b.q3 - b.q1) OR u.unit_price > b.q3 + 3 * (b.q3 - b.q1)"""

CORRECTION_IMPACT_SQL = f"""
SELECT 'invoice' AS doc_type, invoice_date AS date, COUNT(*) AS lines,
       CAST(SUM(COALESCE(amount, 0)) AS DECIMAL(38,6)) AS value
FROM invoice_lines i
WHERE {_GOODS} AND EXISTS (SELECT 1 FROM corrections c WHERE c.invoice_key = i.invoice_no || '_' || i.product_code)
GROUP BY invoice_date
UNION ALL
SELECT 'return', return_date, COUNT(*), CAST(SUM(COALESCE(amount, 0) * 1.12) AS DECIMAL(38,6))
FROM return_lines r
WHERE EXISTS (SELECT 1 FROM corrections c WHERE c.return_key = r.return_no || '_' || r.product_code)
GROUP BY return_date"""

UNMATCHED_CORRECTIONS_SQL = f"""
SELECT 'invoice' AS key_type, invoice_key AS key_value, COUNT(*) AS entries FROM corrections c
WHERE invoice_key IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM invoice_lines i WHERE i.{_GOODS} AND i.invoice_no || '_' || i.product_code = c.invoice_key)
GROUP BY invoice_key
UNION ALL
SELECT 'return', return_key, COUNT(*) FROM corrections c
WHERE return_key IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM return_lines r WHERE r.return_no || '_' || r.product_code = c.return_key)
GROUP BY return_key"""

CALENDAR_DROPPED_LINES_SQL = f"""WITH {PREPARED_INVOICES_CTE}, {RETURN_STOCK_PIVOT_CTE}, {PREPARED_ORDERS_CTE},
s AS (
  SELECT 'invoice' AS source, invoice_date AS date, CAST(amount AS DECIMAL(38,6)) AS value FROM prepared_invoices
  UNION ALL SELECT 'return', return_date, good_returns + bad_returns FROM return_stock_pivot
  UNION ALL SELECT 'order', order_date, value FROM prepared_orders
)
SELECT source, date, COUNT(*) AS lines, CAST(SUM(value) AS DECIMAL(38,6)) AS value FROM s
WHERE NOT EXISTS (SELECT 1 FROM calendar c WHERE c.date = s.date)
GROUP BY source, date"""

DUPLICATE_EXPORT_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS source, source_file, source_row, copies FROM "
    f"(SELECT *, COUNT(*) AS copies FROM {name} GROUP BY ALL) WHERE copies > 1"
    for name in EXPORT_TABLES
)

FACILITY_STOCK_CONDITION_SQL = """
SELECT facility,
       NULLIF(regexp_extract(replace(facility, 'Virtual', 'FG'), '(^|[^A-Za-z0-9_])(FG|BO)([^A-Za-z0-9_]|$)', 2), '') AS condition,
       COUNT(*) AS lines
FROM return_lines GROUP BY facility"""

INVOICES_WITHOUT_ORDER_SQL = f"""
SELECT invoice_no, MIN(invoice_date) AS invoice_date, COUNT(*) AS lines,
       CAST(SUM(COALESCE(amount, 0)) AS DECIMAL(38,4)) AS amount
FROM invoice_lines i
WHERE {_GOODS} AND (order_no IS NULL OR NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.order_no = i.order_no))
GROUP BY invoice_no"""

UNSERVED_INVOICED_ORDERS_SQL = f"""
SELECT order_no, product_code, COUNT(*) AS lines,
       CAST(SUM(COALESCE(amount, 0) * 1.12) AS DECIMAL(38,6)) AS value, MIN(order_date) AS first_date
FROM order_lines o
WHERE status = 'Invoiced' AND order_no IS NOT NULL AND product_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM invoice_lines i WHERE i.{_GOODS}
                  AND i.order_no = o.order_no AND i.product_code = o.product_code)
GROUP BY order_no, product_code"""

ORDER_FULFILMENT_SQL = f"""
WITH o AS (SELECT order_no, product_code, CAST(SUM(COALESCE(amount, 0) * 1.12) AS DECIMAL(38,6)) AS ordered
           FROM order_lines WHERE status IS DISTINCT FROM 'Cancelled'
             AND order_no IS NOT NULL AND product_code IS NOT NULL GROUP BY 1, 2),
     i AS (SELECT order_no, product_code, SUM(COALESCE(amount, 0)) AS invoiced
           FROM invoice_lines WHERE {_GOODS} GROUP BY 1, 2)
SELECT o.order_no, o.product_code, o.ordered, CAST(COALESCE(i.invoiced, 0) AS DECIMAL(38,4)) AS invoiced,
       CASE WHEN o.ordered = 0 THEN NULL
            ELSE CAST(COALESCE(i.invoiced, 0) AS DOUBLE) / CAST(o.ordered AS DOUBLE) END AS fill_rate
FROM o LEFT JOIN i ON i.order_no = o.order_no AND i.product_code = o.product_code"""

VAT_BREAKDOWN_DAILY_SQL = f"""WITH {PREPARED_INVOICES_CTE}
SELECT invoice_date, CAST(SUM(amount) AS DECIMAL(38,4)) AS gross,
       CAST(SUM(amount) AS DOUBLE) / 1.12 AS net_of_vat,
       CAST(SUM(amount) AS DOUBLE) - CAST(SUM(amount) AS DOUBLE) / 1.12 AS vat,
       COUNT(*) AS lines
FROM prepared_invoices GROUP BY invoice_date"""
