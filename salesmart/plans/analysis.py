"""Sales analyses built on the reports: flashes, roll-ups, rankings, windows and scores.

They read the report measures summed per (date, customer, product) before the lookup
joins (``*_groups``), never the sorted reports; a group carries the number of report rows
it stands for, so repeated rows (lookup fan-out) count each time, as in the reports.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.config import DEFAULT_SETTINGS, ReportSettings
from salesmart.functions.expressions import month_start, strip_legacy
from salesmart.operators.ranking import count_below, with_totals_before
from salesmart.plans.prepare import (
    PREPARED_INVOICES_CTE,
    RETURN_STOCK_PIVOT_CTE,
    countable_returns,
    goods_lines,
    kept_returns,
    prepare_invoices,
    return_stock_pivot,
)
from salesmart.plans.sales import (
    NET_INVOICED_ROWS_CTE,
    SALES_ORDER_ROWS_CTE,
    SERVED_INVOICE_ROWS_CTE,
    net_invoiced_groups,
    sales_order_groups,
    served_invoice_groups,
)
from salesmart.plans.sellout import NET_SELLOUT_SQL, net_sellout_rows
from salesmart.schemas import REPORT_MONEY, SUMMED_MONEY
from salesmart.session import state_root
from salesmart.sources.tables import Tables

def _zero() -> Column:
    return F.lit(0).cast(REPORT_MONEY)


def _money_sum(c: str | Column) -> Column:
    return F.coalesce(F.sum(c), _zero()).cast(REPORT_MONEY)


def branch_daily_flash(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per branch and day: served, good and bad returns, net value and volume, and the
    invoiced-order value. Both reports are stacked and grouped once (one shuffle)."""
    net = net_invoiced_groups(t, cfg).select(
        "branch", "date",
        (F.col("net_value") + F.col("good_returns") + F.col("bad_returns")).alias("served_value"),
        "good_returns", "bad_returns", "net_value",
        F.col("volume").alias("net_volume"), _zero().alias("order_value"),
    )
    orders = sales_order_groups(t, cfg).select(
        "branch", "date", _zero().alias("served_value"), _zero().alias("good_returns"),
        _zero().alias("bad_returns"), _zero().alias("net_value"), F.lit(0.0).alias("net_volume"),
        F.col("value").alias("order_value"),
    )
    return net.unionByName(orders).groupBy("branch", "date").agg(
        _money_sum("served_value").alias("served_value"),
        _money_sum("good_returns").alias("good_returns"),
        _money_sum("bad_returns").alias("bad_returns"),
        _money_sum("net_value").alias("net_value"),
        F.sum("net_volume").alias("net_volume"),
        _money_sum("order_value").alias("order_value"),
    )


def weekly_sales_by_supervisor(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Net value, volume, customers served and lines per calendar week and supervisor."""
    return net_invoiced_groups(t, cfg).groupBy("week", "supervisor").agg(
        _money_sum("net_value").alias("net_value"),
        F.sum("volume").alias("volume"),
        F.count_distinct("customer_code").alias("customers"),
        F.sum("lines").alias("lines"),
    )


def sales_by_category_week(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Net value, volume and distinct products per calendar week and category (as joined)."""
    return net_invoiced_groups(t, cfg).groupBy("week", "category").agg(
        _money_sum("net_value").alias("net_value"),
        F.sum("volume").alias("volume"),
        F.count_distinct("product_code").alias("products"),
    )


def _top(df: DataFrame, group: str, measure: str, key: str, k: int) -> DataFrame:
    """Ranks 1..k per ``group`` by ``measure`` descending, ties by ``key`` ascending.

    The rank filter lets Spark prune each partition to k rows per group before the
    window's shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.col(measure).desc(), F.col(key).asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_customers_by_branch(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest net value in each branch."""
    sums = (
        net_invoiced_groups(t, cfg)
        .where(F.col("customer_code").isNotNull())
        .groupBy("branch", "customer_code")
        .agg(_money_sum("net_value").alias("net_value"))
    )
    return _top(sums, "branch", "net_value", "customer_code", k).select("branch", "rank", "customer_code", "net_value")


def top_products_by_volume(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, k: int = 20) -> DataFrame:
    """The ``k`` products with the highest net case volume in each month."""
    sums = (
        net_invoiced_groups(t, cfg)
        .where(F.col("product_code").isNotNull())
        .groupBy(month_start("date").alias("month"), "product_code")
        .agg(F.sum("volume").alias("volume"), _money_sum("net_value").alias("net_value"))
    )
    return _top(sums, "month", "volume", "product_code", k).select("month", "rank", "product_code", "volume", "net_value")


def return_rate_by_customer(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Returned value (good and bad) as a share of served value per customer."""
    served = prepare_invoices(t, cfg).select(
        "customer_code", F.col("amount").cast(REPORT_MONEY).alias("served"), _zero().alias("good"), _zero().alias("bad")
    )
    returns = return_stock_pivot(t, cfg).select(
        "customer_code", _zero().alias("served"), F.col("good_returns").alias("good"), F.col("bad_returns").alias("bad")
    )
    sums = (
        served.unionByName(returns)
        .where(F.col("customer_code").isNotNull())
        .groupBy("customer_code")
        .agg(
            _money_sum("served").alias("served"),
            _money_sum("good").alias("good_returns"),
            _money_sum("bad").alias("bad_returns"),
        )
    )
    return sums.withColumn(
        "return_rate",
        F.when(F.col("served") == 0, F.lit(None).cast("double")).otherwise(
            (F.col("good_returns") + F.col("bad_returns")).cast("double") / F.col("served").cast("double")
        ),
    )


def bad_stock_share_by_product(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Share of returned value that came back as bad stock, per product code as exported."""
    sums = return_stock_pivot(t, cfg).groupBy("product_code").agg(
        _money_sum("good_returns").alias("good_returns"),
        _money_sum("bad_returns").alias("bad_returns"),
        F.count(F.lit(1)).alias("groups"),
    )
    total = F.col("good_returns") + F.col("bad_returns")
    return sums.withColumn(
        "bad_share",
        F.when(total == 0, F.lit(None).cast("double")).otherwise(
            F.col("bad_returns").cast("double") / total.cast("double")
        ),
    )


def rep_productivity_week(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per rep and week of the served-invoice report: lines, customers, products, value, volume."""
    return served_invoice_groups(t, cfg).groupBy("week", "employee_code").agg(
        F.sum("lines").alias("lines"),
        F.count_distinct("customer_code").alias("customers"),
        F.count_distinct("product_code").alias("products"),
        _money_sum("value").alias("value"),
        F.sum("volume").alias("volume"),
    )


def latest_report_date(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> Column:
    """The latest date of the net-invoiced report, found without its lookups."""
    sold = prepare_invoices(t, cfg).select(F.col("invoice_date").alias("_date"))
    returned = countable_returns(kept_returns(t, cfg)).select(F.col("return_date").alias("_date"))
    dates = sold.union(returned).distinct()
    return dates.join(t.calendar, F.col("_date") == F.col("date"), "left_semi").select(F.max("_date")).scalar()


def month_to_date_vs_prior(
    t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, as_of: date | None = None
) -> DataFrame:
    """Month-to-date net value per branch against the same days of the previous month
    (the prior window ends on the same day number, capped at that month's last day)."""
    rows = net_invoiced_groups(t, cfg)
    as_of_col = F.lit(as_of) if as_of else latest_report_date(t, cfg)
    cur_start = F.trunc(as_of_col, "month")
    prior_start = F.add_months(cur_start, -1)
    prior_end = F.least(F.date_add(prior_start, F.dayofmonth(as_of_col) - 1), F.last_day(prior_start))
    in_cur = F.col("date").between(cur_start, as_of_col)
    in_prior = F.col("date").between(prior_start, prior_end)
    sums = (
        rows.where(in_cur | in_prior)
        .groupBy("branch")
        .agg(
            _money_sum(F.when(in_cur, F.col("net_value"))).alias("mtd"),
            _money_sum(F.when(in_prior, F.col("net_value"))).alias("prior"),
        )
    )
    return sums.withColumn(
        "growth",
        F.when(F.col("prior") == 0, F.lit(None).cast("double")).otherwise(
            F.col("mtd").cast("double") / F.col("prior").cast("double") - 1
        ),
    )


def running_mtd_by_branch(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily net value per branch with its running month-to-date total."""
    daily = net_invoiced_groups(t, cfg).groupBy("branch", "date").agg(_money_sum("net_value").alias("day_value"))
    w = Window.partitionBy("branch", month_start("date")).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_mtd", F.sum("day_value").over(w).cast(REPORT_MONEY))


def week_order(t: Tables) -> DataFrame:
    """Each calendar week label with the label before it, labels ordered by first date.

    The calendar is a fixed, small reference (one row per day), so one ordered window
    over its labels is cheap.
    """
    firsts = t.calendar.groupBy("week").agg(F.min("date").alias("_first"))
    return firsts.select("week", F.lag("week").over(Window.orderBy("_first", "week")).alias("prev_week"))


def week_over_week_category(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Net value per category and week with the change from the category's previous week."""
    weekly = sales_by_category_week(t, cfg).select("week", "category", "net_value")
    cur = weekly.join(week_order(t), "week", "left")
    prev = weekly.select(
        F.col("week").alias("_p_week"), F.col("category").alias("_p_cat"), F.col("net_value").alias("_p_net")
    )
    rows = cur.join(
        prev,
        (F.col("prev_week") == F.col("_p_week")) & F.col("category").eqNullSafe(F.col("_p_cat")),
        "left",
    )
    prev_net = F.coalesce(F.col("_p_net"), _zero()).cast(REPORT_MONEY)
    return rows.select(
        "category", "week", "net_value", prev_net.alias("prev_net_value"),
        (F.col("net_value") - prev_net).cast(REPORT_MONEY).alias("change"),
    )


def rolling_four_week_customer(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, days: int = 28) -> DataFrame:
    """Each customer's net value over the ``days`` ending on every day it traded.

    Rows are first summed per customer and day, so each window partition holds at most
    one row per day of the customer's history.
    """
    daily = (
        net_invoiced_groups(t, cfg)
        .where(F.col("customer_code").isNotNull())
        .groupBy("customer_code", "date")
        .agg(_money_sum("net_value").alias("day_value"))
        .withColumn("_day", F.datediff("date", F.lit(date(1970, 1, 1))))
    )
    w = Window.partitionBy("customer_code").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "customer_code", "date", "day_value",
        F.sum("day_value").over(w).cast(REPORT_MONEY).alias("rolling_28d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_active"),
    )


def sales_rollup_branch_category_week(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Net value, volume and lines rolled up from (branch, category, week) to (branch,
    category), branch and a grand total; ``level`` tells rolled-up columns from nulls."""
    rolled = net_invoiced_groups(t, cfg).rollup("branch", "category", "week").agg(
        _money_sum("net_value").alias("net_value"),
        F.sum("volume").alias("volume"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return rolled.select(level.cast("int").alias("level"), "branch", "category", "week", "net_value", "volume", "lines")


def abc_product_classes(
    t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, a_share: float = 0.80, b_share: float = 0.95
) -> DataFrame:
    """Pareto class of each product with a positive net value, by the share of the total
    held by the products ranked before it.

    Products are ranked in ranges of their value, so that no task orders the whole catalog.
    """
    state_root(t.spark)
    sums = (
        net_invoiced_groups(t, cfg)
        .where(F.col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(_money_sum("net_value").alias("net_value"))
        .where(F.col("net_value") > 0)
        .checkpoint()
    )
    total = sums.select(F.sum("net_value")).scalar()
    ranked = with_totals_before(sums, "net_value", "product_code").select(
        "product_code", "net_value",
        (F.col("rows_before") + 1).cast("int").alias("rank"),
        (F.col("sum_before").cast("double") / total.cast("double")).alias("share_before"),
    )
    return ranked.withColumn(
        "class",
        F.when(F.col("share_before") < a_share, "A").when(F.col("share_before") < b_share, "B").otherwise("C"),
    )


def _score_below(df: DataFrame, measure: str, name: str, onto: DataFrame) -> DataFrame:
    """Add to ``onto`` ``name`` = 1 + floor(5 x (rows of ``df`` with a smaller ``measure``) / rows).

    The counts of smaller values come from an exact ranged rank over the distinct values
    (no single-task window); the scores join back to the rows by value.
    """
    n = df.select(F.count(F.lit(1))).scalar()
    below = count_below(df, measure, "_below").select(
        F.col(measure).alias(f"_{name}_v"),
        (1 + F.floor(F.col("_below") * 5 / n)).cast("int").alias(name),
    )
    return onto.join(below, F.col(measure) == F.col(f"_{name}_v"), "left").drop(f"_{name}_v")


def customer_rfm_scores(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Recency, frequency and monetary scores of 1 to 5 per invoiced customer (ties share a
    score; recent buyers score high)."""
    lines = prepare_invoices(t, cfg).where(F.col("customer_code").isNotNull())
    as_of = lines.select(F.max("invoice_date")).scalar()
    per = lines.groupBy("customer_code").agg(
        F.datediff(as_of, F.max("invoice_date")).cast("int").alias("recency_days"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("amount").cast(SUMMED_MONEY).alias("monetary"),
    )
    # One pass over the invoice lines; the three rankings then read this per-customer
    # table from the shared checkpoint folder instead of recomputing it.
    per = per.checkpoint(eager=True)
    scored = per
    for measure, name in {"recency_days": "_r", "frequency": "f_score", "monetary": "m_score"}.items():
        scored = _score_below(per, measure, name, scored)
    r_score = F.greatest(F.lit(1), F.least(F.lit(5), 6 - F.col("_r"))).cast("int")
    return scored.select(
        "customer_code", "recency_days", "frequency", "monetary", r_score.alias("r_score"), "f_score", "m_score"
    )


def baskets(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct (invoice_no, product_code) of the non-tax lines, codes as exported."""
    return (
        goods_lines(t.invoice_lines, cfg)
        .where(F.col("invoice_no").isNotNull() & F.col("product_code").isNotNull())
        .select("invoice_no", "product_code")
        .distinct()
    )


def _frequent_items(items: DataFrame, min_count: Column | int) -> DataFrame:
    counts = items.groupBy("product_code").agg(F.count(F.lit(1)).alias("baskets"))
    return counts.where(F.col("baskets") >= min_count)


def _pairs(items: DataFrame, frequent: DataFrame) -> DataFrame:
    """Pairs of frequent items sharing a basket (a < b). Only items that can reach the
    support threshold take part, since a pair is never more frequent than its items."""
    kept = items.join(frequent.select(F.col("product_code").alias("_f")), F.col("product_code") == F.col("_f"), "left_semi")
    a = kept.select(F.col("invoice_no").alias("_inv"), F.col("product_code").alias("product_a"))
    b = kept.select(F.col("invoice_no").alias("_inv_b"), F.col("product_code").alias("product_b"))
    return a.join(b, (F.col("_inv") == F.col("_inv_b")) & (F.col("product_a") < F.col("product_b")), "inner").select(
        "_inv", "product_a", "product_b"
    )


def basket_pair_counts(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, min_support: int = 20) -> DataFrame:
    """Pairs of products on the same invoice held by at least ``min_support`` invoices."""
    items = baskets(t, cfg)
    pairs = _pairs(items, _frequent_items(items, min_support))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("invoices"))
        .where(F.col("invoices") >= min_support)
    )


def frequent_product_sets(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, min_share: float = 0.01) -> DataFrame:
    """All sets of one to three products found together on at least ``min_share`` of the
    invoices (level-wise: a set is counted only when all its subsets are frequent). The
    baskets are written once, as every level reads them."""
    state_root(t.spark)
    items = baskets(t, cfg).checkpoint()
    n = items.select(F.count_distinct("invoice_no")).scalar()
    min_count = n * F.lit(min_share)
    singles = _frequent_items(items, min_count)
    pair_rows = _pairs(items, singles)
    pairs = (
        pair_rows.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .where(F.col("baskets") >= min_count)
    )
    # Triples a < b < c: a frequent pair (a, b) in a basket extended by a later item c of
    # the same basket, kept when (a, c) and (b, c) are frequent pairs too.
    basket_pairs = pair_rows.join(
        pairs.select(F.col("product_a").alias("_pa"), F.col("product_b").alias("_pb")),
        (F.col("product_a") == F.col("_pa")) & (F.col("product_b") == F.col("_pb")),
        "left_semi",
    )
    c = basket_pairs.select(F.col("_inv").alias("_inv_c"), F.col("product_a").alias("_cb"), F.col("product_b").alias("product_c"))
    triples = basket_pairs.join(
        c, (F.col("_inv") == F.col("_inv_c")) & (F.col("product_b") == F.col("_cb")), "inner"
    )
    ac = pairs.select(F.col("product_a").alias("_a1"), F.col("product_b").alias("_c1"))
    triples = triples.join(ac, (F.col("product_a") == F.col("_a1")) & (F.col("product_c") == F.col("_c1")), "left_semi")
    triple_counts = (
        triples.groupBy("product_a", "product_b", "product_c")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .where(F.col("baskets") >= min_count)
    )
    out = (
        singles.select(F.col("product_code").alias("items"), F.lit(1).alias("size"), "baskets")
        .unionByName(pairs.select(F.concat_ws("|", "product_a", "product_b").alias("items"), F.lit(2).alias("size"), "baskets"))
        .unionByName(
            triple_counts.select(
                F.concat_ws("|", "product_a", "product_b", "product_c").alias("items"), F.lit(3).alias("size"), "baskets"
            )
        )
    )
    return out.select("items", F.col("size").cast("int"), "baskets", (F.col("baskets") / F.lit(n)).cast("double").alias("share"))


def product_reach_month(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Numeric distribution: share of the month's buying customers that bought each product."""
    lines = (
        prepare_invoices(t, cfg)
        .where((F.col("amount") > 0) & F.col("customer_code").isNotNull())
        .select(
            month_start("invoice_date").alias("month"),
            strip_legacy("product_code", cfg.legacy_marker).alias("product_code"),
            "customer_code",
        )
    )
    bought = lines.where("product_code is not null")
    per_product = bought.groupBy("month", "product_code").agg(F.count_distinct("customer_code").alias("customers"))
    buyers = lines.groupBy(F.col("month").alias("_m")).agg(F.count_distinct("customer_code").alias("_buyers"))
    return per_product.join(buyers, F.col("month") == F.col("_m"), "inner").select(
        "month", "product_code", "customers",
        (F.col("customers") / F.col("_buyers")).cast("double").alias("reach"),
    )


def sellout_by_customer_month(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly net sell-out quantity and documents per customer and product."""
    return (
        net_sellout_rows(t, cfg)
        .groupBy(month_start("transaction_date").alias("month"), "customer_code", "product_code")
        .agg(
            F.sum("quantity").cast(SUMMED_MONEY).alias("quantity"),
            F.count_distinct("document_number").alias("documents"),
        )
    )


def approx_distinct_customers_per_product(
    t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, rsd: float = 0.01, exact_below: int = 200
) -> DataFrame:
    """Approximate distinct customers per product (HyperLogLog++, ``rsd`` relative error),
    exact for products whose estimate is at most ``exact_below``.

    Small products are recounted exactly from their distinct (product, customer) pairs,
    a set bounded by ``exact_below`` per product; large products keep the sketch.
    """
    lines = goods_lines(t.invoice_lines, cfg).where(
        F.col("product_code").isNotNull() & F.col("customer_code").isNotNull()
    )
    est = lines.groupBy("product_code").agg(
        F.approx_count_distinct("customer_code", rsd).alias("_est"), F.count(F.lit(1)).alias("lines")
    )
    small = est.where(F.col("_est") <= exact_below).select(F.col("product_code").alias("_small"))
    exact = (
        lines.join(small, F.col("product_code") == F.col("_small"), "left_semi")
        .groupBy(F.col("product_code").alias("_e_code"))
        .agg(F.count_distinct("customer_code").alias("_exact"))
    )
    return est.join(exact, F.col("product_code") == F.col("_e_code"), "left").select(
        "product_code", F.coalesce("_exact", "_est").cast("double").alias("customers_estimate"), "lines"
    )


def invoice_totals(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per invoice: total of its non-tax lines (missing amounts 0) and its first date."""
    return (
        goods_lines(t.invoice_lines, cfg)
        .where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            F.sum(F.coalesce(F.col("amount"), F.lit(0))).alias("total"),
            F.min("invoice_date").alias("first_date"),
        )
    )


def approx_invoice_value_quantiles(
    t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of invoice totals per month (rank error at most 1/``accuracy``)."""
    totals = invoice_totals(t, cfg).select(month_start("first_date").alias("month"), F.col("total").cast("double").alias("total"))
    per_month = totals.groupBy("month").agg(
        F.percentile_approx("total", list(quantiles), accuracy).alias("_values"),
        F.count(F.lit(1)).alias("invoices"),
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    return per_month.select(
        "month", F.posexplode(qs).alias("_i", "q"), "_values", "invoices"
    ).select("month", "q", F.col("_values")[F.col("_i")].alias("value"), "invoices")


# Reference SQL (DuckDB) for the analyses, over the report CTEs.
BRANCH_DAILY_FLASH_SQL = f"""
WITH n AS (WITH {NET_INVOICED_ROWS_CTE}
           SELECT branch, date, net_value + good_returns + bad_returns AS served_value, good_returns,
                  bad_returns, net_value, volume AS net_volume, CAST(0 AS DECIMAL(38,6)) AS order_value
           FROM net_invoiced),
     o AS (WITH {SALES_ORDER_ROWS_CTE}
           SELECT branch, date, 0, 0, 0, 0, 0.0, value FROM sales_orders)
SELECT branch, date, CAST(SUM(served_value) AS DECIMAL(38,6)) AS served_value,
       CAST(SUM(good_returns) AS DECIMAL(38,6)) AS good_returns,
       CAST(SUM(bad_returns) AS DECIMAL(38,6)) AS bad_returns,
       CAST(SUM(net_value) AS DECIMAL(38,6)) AS net_value, SUM(net_volume) AS net_volume,
       CAST(SUM(order_value) AS DECIMAL(38,6)) AS order_value
FROM (SELECT * FROM n UNION ALL SELECT * FROM o) GROUP BY branch, date"""

WEEKLY_SALES_BY_SUPERVISOR_SQL = f"""WITH {NET_INVOICED_ROWS_CTE}
SELECT week, supervisor, CAST(SUM(net_value) AS DECIMAL(38,6)) AS net_value, SUM(volume) AS volume,
       COUNT(DISTINCT customer_code) AS customers, COUNT(*) AS lines
FROM net_invoiced GROUP BY week, supervisor"""

SALES_BY_CATEGORY_WEEK_SQL = f"""WITH {NET_INVOICED_ROWS_CTE}
SELECT week, category, CAST(SUM(net_value) AS DECIMAL(38,6)) AS net_value, SUM(volume) AS volume,
       COUNT(DISTINCT product_code) AS products
FROM net_invoiced GROUP BY week, category"""

TOP_CUSTOMERS_BY_BRANCH_SQL = f"""WITH {NET_INVOICED_ROWS_CTE},
s AS (SELECT branch, customer_code, CAST(SUM(net_value) AS DECIMAL(38,6)) AS net_value
      FROM net_invoiced WHERE customer_code IS NOT NULL GROUP BY branch, customer_code),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY branch ORDER BY net_value DESC, customer_code) AS INTEGER) AS rank FROM s)
SELECT branch, rank, customer_code, net_value FROM r WHERE rank <= 10"""

TOP_PRODUCTS_BY_VOLUME_SQL = f"""WITH {NET_INVOICED_ROWS_CTE},
s AS (SELECT date_trunc('month', date) AS month, product_code, SUM(volume) AS volume,
             CAST(SUM(net_value) AS DECIMAL(38,6)) AS net_value
      FROM net_invoiced WHERE product_code IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY volume DESC, product_code) AS INTEGER) AS rank FROM s)
SELECT CAST(month AS DATE) AS month, rank, product_code, volume, net_value FROM r WHERE rank <= 20"""

RETURN_RATE_BY_CUSTOMER_SQL = f"""WITH {PREPARED_INVOICES_CTE}, {RETURN_STOCK_PIVOT_CTE},
u AS (SELECT customer_code, amount AS served, 0 AS good, 0 AS bad FROM prepared_invoices
      UNION ALL SELECT customer_code, 0, good_returns, bad_returns FROM return_stock_pivot),
s AS (SELECT customer_code, CAST(SUM(served) AS DECIMAL(38,6)) AS served,
             CAST(SUM(good) AS DECIMAL(38,6)) AS good_returns, CAST(SUM(bad) AS DECIMAL(38,6)) AS bad_returns
      FROM u WHERE customer_code IS NOT NULL GROUP BY customer_code)
SELECT *, CASE WHEN served = 0 THEN NULL
               ELSE CAST(good_returns + bad_returns AS DOUBLE) / CAST(served AS DOUBLE) END AS return_rate
FROM s"""

BAD_STOCK_SHARE_BY_PRODUCT_SQL = f"""WITH {RETURN_STOCK_PIVOT_CTE},
s AS (SELECT product_code, CAST(SUM(good_returns) AS DECIMAL(38,6)) AS good_returns,
             CAST(SUM(bad_returns) AS DECIMAL(38,6)) AS bad_returns, COUNT(*) AS groups
      FROM return_stock_pivot GROUP BY product_code)
SELECT *, CASE WHEN good_returns + bad_returns = 0 THEN NULL
               ELSE CAST(bad_returns AS DOUBLE) / CAST(good_returns + bad_returns AS DOUBLE) END AS bad_share
FROM s"""

REP_PRODUCTIVITY_WEEK_SQL = f"""WITH {SERVED_INVOICE_ROWS_CTE}
SELECT week, employee_code, COUNT(*) AS lines, COUNT(DISTINCT customer_code) AS customers,
       COUNT(DISTINCT product_code) AS products, CAST(SUM(value) AS DECIMAL(38,6)) AS value,
       SUM(volume) AS volume
FROM served_invoice GROUP BY week, employee_code"""

MONTH_TO_DATE_VS_PRIOR_SQL = f"""WITH {NET_INVOICED_ROWS_CTE},
a AS (SELECT MAX(date) AS d FROM net_invoiced),
w AS (SELECT d, CAST(date_trunc('month', d) AS DATE) AS cs,
             CAST(date_trunc('month', d) - INTERVAL 1 MONTH AS DATE) AS ps FROM a),
w2 AS (SELECT *, LEAST(CAST(ps + (dayofmonth(d) - 1) * INTERVAL 1 DAY AS DATE), last_day(ps)) AS pe FROM w),
s AS (SELECT branch,
             CAST(COALESCE(SUM(net_value) FILTER (WHERE date BETWEEN cs AND d), 0) AS DECIMAL(38,6)) AS mtd,
             CAST(COALESCE(SUM(net_value) FILTER (WHERE date BETWEEN ps AND pe), 0) AS DECIMAL(38,6)) AS prior
      FROM net_invoiced, w2
      WHERE date BETWEEN cs AND d OR date BETWEEN ps AND pe GROUP BY branch)
SELECT *, CASE WHEN prior = 0 THEN NULL ELSE CAST(mtd AS DOUBLE) / CAST(prior AS DOUBLE) - 1 END AS growth FROM s"""

RUNNING_MTD_BY_BRANCH_SQL = f"""WITH {NET_INVOICED_ROWS_CTE},
d AS (SELECT branch, date, CAST(SUM(net_value) AS DECIMAL(38,6)) AS day_value FROM net_invoiced GROUP BY branch, date)
SELECT branch, date, day_value,
       CAST(SUM(day_value) OVER (PARTITION BY branch, date_trunc('month', date) ORDER BY date
                                 ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,6)) AS running_mtd
FROM d"""

WEEK_OVER_WEEK_CATEGORY_SQL = f"""WITH {NET_INVOICED_ROWS_CTE},
s AS (SELECT week, category, CAST(SUM(net_value) AS DECIMAL(38,6)) AS net_value FROM net_invoiced GROUP BY week, category),
wk AS (SELECT week, LAG(week) OVER (ORDER BY MIN(date), week) AS prev_week FROM calendar GROUP BY week)
SELECT s.category, s.week, s.net_value, CAST(COALESCE(p.net_value, 0) AS DECIMAL(38,6)) AS prev_net_value,
       CAST(s.net_value - COALESCE(p.net_value, 0) AS DECIMAL(38,6)) AS change
FROM s LEFT JOIN wk ON wk.week = s.week
LEFT JOIN s p ON p.week = wk.prev_week AND p.category IS NOT DISTINCT FROM s.category"""

ROLLING_FOUR_WEEK_CUSTOMER_SQL = f"""WITH {NET_INVOICED_ROWS_CTE},
d AS (SELECT customer_code, date, CAST(SUM(net_value) AS DECIMAL(38,6)) AS day_value
      FROM net_invoiced WHERE customer_code IS NOT NULL GROUP BY customer_code, date)
SELECT a.customer_code, a.date, a.day_value, CAST(SUM(b.day_value) AS DECIMAL(38,6)) AS rolling_28d,
       CAST(COUNT(*) AS INTEGER) AS days_active
FROM d a JOIN d b ON b.customer_code = a.customer_code AND b.date BETWEEN a.date - INTERVAL 27 DAY AND a.date
GROUP BY a.customer_code, a.date, a.day_value"""

SALES_ROLLUP_BRANCH_CATEGORY_WEEK_SQL = f"""WITH {NET_INVOICED_ROWS_CTE}
SELECT 0 AS level, branch, category, week, CAST(SUM(net_value) AS DECIMAL(38,6)) AS net_value, SUM(volume) AS volume, COUNT(*) AS lines
FROM net_invoiced GROUP BY branch, category, week
UNION ALL SELECT 1, branch, category, NULL, CAST(SUM(net_value) AS DECIMAL(38,6)), SUM(volume), COUNT(*) FROM net_invoiced GROUP BY branch, category
UNION ALL SELECT 2, branch, NULL, NULL, CAST(SUM(net_value) AS DECIMAL(38,6)), SUM(volume), COUNT(*) FROM net_invoiced GROUP BY branch
UNION ALL SELECT 3, NULL, NULL, NULL, CAST(COALESCE(SUM(net_value), 0) AS DECIMAL(38,6)), SUM(volume), COUNT(*) FROM net_invoiced"""

ABC_PRODUCT_CLASSES_SQL = f"""WITH {NET_INVOICED_ROWS_CTE},
s AS (SELECT product_code, CAST(SUM(net_value) AS DECIMAL(38,6)) AS net_value FROM net_invoiced
      WHERE product_code IS NOT NULL GROUP BY product_code HAVING SUM(net_value) > 0),
r AS (SELECT product_code, net_value,
             CAST(row_number() OVER (ORDER BY net_value DESC, product_code) AS INTEGER) AS rank,
             CAST(COALESCE(SUM(net_value) OVER (ORDER BY net_value DESC, product_code
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE)
               / CAST(SUM(net_value) OVER () AS DOUBLE) AS share_before
      FROM s)
SELECT *, CASE WHEN share_before < 0.80 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS class FROM r"""

CUSTOMER_RFM_SCORES_SQL = f"""WITH {PREPARED_INVOICES_CTE},
l AS (SELECT * FROM prepared_invoices WHERE customer_code IS NOT NULL),
p AS (SELECT customer_code, CAST((SELECT MAX(invoice_date) FROM l) - MAX(invoice_date) AS INTEGER) AS recency_days,
             COUNT(DISTINCT invoice_no) AS frequency, CAST(SUM(amount) AS DECIMAL(38,4)) AS monetary
      FROM l GROUP BY customer_code),
n AS (SELECT COUNT(*) AS n FROM p)
SELECT customer_code, recency_days, frequency, monetary,
       CAST(GREATEST(1, LEAST(5, 6 - (1 + floor(5 * (SELECT COUNT(*) FROM p q WHERE q.recency_days < p.recency_days) / n)))) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (SELECT COUNT(*) FROM p q WHERE q.frequency < p.frequency) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (SELECT COUNT(*) FROM p q WHERE q.monetary < p.monetary) / n) AS INTEGER) AS m_score
FROM p, n"""

BASKET_PAIR_COUNTS_SQL = f"""
WITH b AS (SELECT DISTINCT invoice_no, product_code FROM invoice_lines
           WHERE {"item_type IS DISTINCT FROM 'ITM_SALES_TAX'"} AND invoice_no IS NOT NULL AND product_code IS NOT NULL)
SELECT x.product_code AS product_a, y.product_code AS product_b, COUNT(*) AS invoices
FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.product_code < y.product_code
GROUP BY 1, 2 HAVING COUNT(*) >= 20"""

PRODUCT_REACH_MONTH_SQL = f"""WITH {PREPARED_INVOICES_CTE},
l AS (SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, replace(product_code, '_old', '') AS product_code,
             customer_code FROM prepared_invoices
      WHERE amount > 0 AND customer_code IS NOT NULL),
m AS (SELECT month, COUNT(DISTINCT customer_code) AS buyers FROM l GROUP BY month)
SELECT l.month, l.product_code, COUNT(DISTINCT l.customer_code) AS customers,
       CAST(COUNT(DISTINCT l.customer_code) AS DOUBLE) / MAX(m.buyers) AS reach
FROM l JOIN m ON m.month = l.month WHERE l.product_code IS NOT NULL GROUP BY l.month, l.product_code"""

SELLOUT_BY_CUSTOMER_MONTH_SQL = f"""WITH s AS ({NET_SELLOUT_SQL})
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, customer_code, product_code,
       CAST(SUM(quantity) AS DECIMAL(38,4)) AS quantity, COUNT(DISTINCT document_number) AS documents
FROM s GROUP BY 1, 2, 3"""


def customer_clusters(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, k: int = 4, max_rounds: int = 50) -> DataFrame:
    """Segments of invoiced customers by k-means over their (r, f, m) scores.

    Scores take values 1 to 5, so there are at most 125 distinct points whatever the
    number of customers. Customers are first counted per distinct point on the cluster;
    Lloyd's iterations then run on those weighted points (a fixed, bounded input) and the
    resulting point-to-cluster map joins back to every customer.

    Initial centres are the distinct points in ascending order taken at positions
    floor(i x d / k); a point goes to the nearest centre (ties to the lower cluster); an
    empty cluster keeps its centre; iterations stop when no assignment changes.
    """
    import numpy as np

    # The scores feed both the weighted points and the join back: computed once and kept
    # in the shared checkpoint folder.
    scores = customer_rfm_scores(t, cfg).checkpoint(eager=True)
    spark = scores.sparkSession
    dims = ["r_score", "f_score", "m_score"]
    weighted = scores.groupBy(*dims).agg(F.count(F.lit(1)).alias("n")).orderBy(*dims).collect()
    pts = np.array([[r[d] for d in dims] for r in weighted], dtype=float).reshape(-1, 3)
    wts = np.array([r["n"] for r in weighted], dtype=float)
    d = len(pts)
    kk = min(k, d)
    centres = pts[[(i * d) // kk for i in range(kk)]].copy() if kk else np.empty((0, 3))
    assign = None
    for _ in range(max_rounds):
        if not kk:
            break
        dist = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = dist.argmin(axis=1)
        if assign is not None and np.array_equal(new, assign):
            break
        assign = new
        for c in range(kk):
            members = assign == c
            if members.any():
                centres[c] = (pts[members] * wts[members, None]).sum(axis=0) / wts[members].sum()
    rows = [
        (int(p[0]), int(p[1]), int(p[2]), int(a), float(centres[a][0]), float(centres[a][1]), float(centres[a][2]))
        for p, a in zip(pts, assign if assign is not None else [])
    ]
    mapping = spark.createDataFrame(
        rows, "r_score int, f_score int, m_score int, cluster int, centre_r double, centre_f double, centre_m double"
    )
    return scores.join(F.broadcast(mapping), dims, "inner").select(
        "customer_code", "cluster", "centre_r", "centre_f", "centre_m"
    )
