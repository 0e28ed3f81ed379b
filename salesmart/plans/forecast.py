"""Forward-looking analyses: weekly demand forecasts and customer churn scores.

Both are built from the reports with Spark aggregations and Spark ML, so their cost grows
with the data like the reports' and nothing is gathered on the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.config import DEFAULT_SETTINGS, ReportSettings
from salesmart.functions.expressions import parse_mdy
from salesmart.plans.prepare import prepare_invoices, return_stock_pivot
from salesmart.plans.sales import net_invoiced_groups
from salesmart.session import state_root
from salesmart.sources.tables import Tables

HALF_LIFE = 16.0  # weeks after which a week counts half in the trend
_EPOCH = date(1970, 1, 5)  # a Monday: week numbers count whole weeks from it


def weekly_volume(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Net case volume per product, branch and week (weeks start on Monday), with every
    week from a series' first sale to the last week of the data present (0 when nothing sold)."""
    rows = net_invoiced_groups(t, cfg).where(F.col("product_code").isNotNull())
    sums = rows.groupBy(
        "product_code", "branch", F.date_trunc("week", F.col("date")).cast("date").alias("week_start")
    ).agg(F.sum("volume").alias("volume"))
    last_week = sums.agg(F.max("week_start")).first()[0]
    spans = sums.groupBy("product_code", "branch").agg(
        F.min("week_start").alias("_first"), F.lit(last_week).cast("date").alias("_last")
    )
    grid = spans.select(
        "product_code", "branch",
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 7 DAYS"))).alias("week_start"),
    )
    sold = sums.select(
        F.col("product_code").alias("_s_code"), F.col("branch").alias("_s_branch"),
        F.col("week_start").alias("_s_week"), "volume",
    )
    keys = (
        F.col("product_code").eqNullSafe(F.col("_s_code"))
        & F.col("branch").eqNullSafe(F.col("_s_branch"))
        & (F.col("week_start") == F.col("_s_week"))
    )
    return grid.join(sold, keys, "left").select(
        "product_code", "branch", "week_start",
        F.coalesce(F.col("volume"), F.lit(0.0)).alias("volume"),
        F.floor(F.datediff(F.col("week_start"), F.lit(_EPOCH)) / 7).cast("int").alias("week_no"),
    )


def _series_max(history: DataFrame, name: str) -> DataFrame:
    """Each series' last week number, keyed by renamed columns for a join back."""
    return history.groupBy(F.col("product_code").alias("_m_code"), F.col("branch").alias("_m_branch")).agg(
        F.max("week_no").alias(name)
    )


def _same_series() -> Column:
    return F.col("product_code").eqNullSafe(F.col("_m_code")) & F.col("branch").eqNullSafe(F.col("_m_branch"))


def fit_trend(history: DataFrame, half_life: float = HALF_LIFE) -> DataFrame:
    """Per series, a least-squares line over all its weeks, of which older ones weigh less.

    A week's weight halves every ``half_life`` weeks. The fit needs only five weighted sums per
    series, so it is one aggregation with partial sums before the shuffle. A series with one
    week gets a flat line.
    """
    aged = history.join(_series_max(history, "_last_week"), _same_series(), "inner")
    x, y = (F.col("week_no") - F.col("_last_week")).cast("double"), F.col("volume")
    weight = F.pow(F.lit(2.0), x / half_life)
    sums = aged.groupBy("product_code", "branch").agg(
        F.sum(weight).alias("n"), F.sum(weight * x).alias("sx"), F.sum(weight * y).alias("sy"),
        F.sum(weight * x * y).alias("sxy"), F.sum(weight * x * x).alias("sxx"),
        F.max("_last_week").alias("last_week"),
    )
    spread = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(spread < 1e-9, F.lit(0.0)).otherwise((F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / spread)
    return sums.select(
        "product_code", "branch", "last_week", slope.alias("slope"),
        ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("intercept"),
    )


def forecast_from(fits: DataFrame, horizon: int) -> DataFrame:
    """Volumes for the ``horizon`` weeks after each series' last week (never below 0)."""
    steps = F.sequence(F.lit(1), F.lit(horizon))
    return fits.select("*", F.explode(steps).alias("horizon")).select(
        "product_code", "branch",
        F.date_add(F.lit(_EPOCH), ((F.col("last_week") + F.col("horizon")) * 7).cast("int")).alias("week_start"),
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("horizon")).alias("forecast_volume"),
    )


def product_demand_forecast(
    t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, horizon: int = 4, half_life: float = HALF_LIFE
) -> DataFrame:
    """Forecast case volume per product and branch for the next ``horizon`` weeks from the
    net-invoiced history: a linear trend over all weeks, in which recent ones weigh most."""
    return forecast_from(fit_trend(weekly_volume(t, cfg), half_life), horizon)


def forecast_backtest(
    t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, horizon: int = 4, half_life: float = HALF_LIFE
) -> DataFrame:
    """Held-out accuracy: fit on all weeks but the last ``horizon`` of each series, forecast
    those weeks, and compare. One row: series, weeks, mean absolute error, weighted absolute
    percentage error, and the same error for a naive last-week forecast."""
    history = weekly_volume(t, cfg)
    tagged = history.join(_series_max(history, "_end"), _same_series(), "inner").select(
        "product_code", "branch", "week_no", "week_start", "volume", "_end"
    )
    train = tagged.where(F.col("week_no") <= F.col("_end") - horizon).drop("_end")
    test = tagged.where(F.col("week_no") > F.col("_end") - horizon).drop("_end")
    pred = forecast_from(fit_trend(train, half_life), horizon).select(
        F.col("product_code").alias("_m_code"), F.col("branch").alias("_m_branch"),
        F.col("week_start").alias("_p_week"), "forecast_volume",
    )
    naive = train.groupBy(F.col("product_code").alias("_n_code"), F.col("branch").alias("_n_branch")).agg(
        F.max_by("volume", "week_no").alias("_naive")
    )
    scored = test.join(pred, _same_series() & (F.col("week_start") == F.col("_p_week")), "inner").join(
        naive,
        F.col("product_code").eqNullSafe(F.col("_n_code")) & F.col("branch").eqNullSafe(F.col("_n_branch")),
        "inner",
    )
    return scored.agg(
        F.count(F.lit(1)).alias("weeks"),
        F.avg(F.abs(F.col("volume") - F.col("forecast_volume"))).alias("mae"),
        (F.sum(F.abs(F.col("volume") - F.col("forecast_volume"))) / F.sum(F.abs("volume"))).alias("wape"),
        (F.sum(F.abs(F.col("volume") - F.col("_naive"))) / F.sum(F.abs("volume"))).alias("naive_wape"),
    )


OUTCOME_DAYS = 30  # training features end so many days before the statuses were read


def customer_features(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, days_back: int = 0) -> DataFrame:
    """Purchase-history features per customer code of the master: tenure, recency,
    frequency, value, lines, distinct products and return share. Customers who never
    bought get recency from their creation and zero activity.

    Only what happened up to ``days_back`` days before the latest invoice counts. The table is
    kept in the checkpoint folder, as fitting reads it several times."""
    state_root(t.spark)
    as_of_col = F.date_sub(t.invoice_lines.select(F.max("invoice_date")).scalar(), days_back)
    lines = prepare_invoices(t, cfg).where(F.col("customer_code").isNotNull() & (F.col("invoice_date") <= as_of_col))
    buys = lines.groupBy(F.col("customer_code").alias("_b_code")).agg(
        F.max("invoice_date").alias("_last"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.sum("amount").cast("double").alias("value"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_code").alias("products"),
    )
    returns = return_stock_pivot(t, cfg).where(F.col("return_date") <= as_of_col).groupBy(F.col("customer_code").alias("_r_code")).agg(
        F.sum(F.col("good_returns") + F.col("bad_returns")).cast("double").alias("_returned")
    )
    master = t.customers.groupBy("customer_code").agg(
        F.min(parse_mdy("created_date")).alias("_created"),
        F.max_by("status", "source_row").alias("status"),
    )
    rows = master.join(buys, F.col("customer_code") == F.col("_b_code"), "left").join(
        returns, F.col("customer_code") == F.col("_r_code"), "left"
    )
    since = F.coalesce(F.col("_last"), F.col("_created"))
    return rows.select(
        "customer_code", "status",
        F.coalesce(F.datediff(as_of_col, F.col("_created")), F.lit(0)).cast("double").alias("tenure_days"),
        F.coalesce(F.datediff(as_of_col, since), F.lit(3650)).cast("double").alias("recency_days"),
        F.coalesce(F.col("invoices"), F.lit(0)).cast("double").alias("invoices"),
        F.log1p(F.greatest(F.coalesce(F.col("value"), F.lit(0.0)), F.lit(0.0))).alias("log_value"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("double").alias("lines"),
        F.coalesce(F.col("products"), F.lit(0)).cast("double").alias("products"),
        F.when(F.coalesce(F.col("value"), F.lit(0.0)) > 0, F.coalesce(F.col("_returned"), F.lit(0.0)) / F.col("value"))
        .otherwise(F.lit(0.0)).alias("return_share"),
    ).checkpoint()


FEATURES = ("tenure_days", "recency_days", "invoices", "log_value", "lines", "products", "return_share")


def churn_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return Pipeline(stages=[assembler, scaler, model])


def labelled_customers(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Customers with a known outcome: label 1 for blocked or inactive, 0 for active.

    A blocked customer can't buy, so purchases near the date of the statuses would give the
    outcome away; the features end OUTCOME_DAYS before it. Customers created since are left out."""
    churned = F.col("status").isin(cfg.blocked_status, "Inactive")
    known = churned | (F.col("status") == cfg.active_status)
    return customer_features(t, cfg, OUTCOME_DAYS).where(known & (F.col("tenure_days") >= 0)).withColumn(
        "label", churned.cast("double")
    )


def churn_score(model: PipelineModel) -> Column:
    """The fitted model's probability of churning as plain arithmetic over the feature columns."""
    _, scaler, regression = model.stages
    score = F.lit(float(regression.intercept))
    for name, weight, mean, spread in zip(FEATURES, regression.coefficients, scaler.mean, scaler.std, strict=True):
        if spread > 0:
            score = score + (F.col(name) - float(mean)) * float(weight / spread)
    return 1 / (1 + F.exp(-score))


def customer_churn_model(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Churn likelihood of each active customer: a logistic regression trained on the
    master's blocked or inactive customers against the active ones, over purchase-history
    features. Columns: customer_code and churn_score (probability of churning)."""
    model = churn_pipeline().fit(labelled_customers(t, cfg))
    active = customer_features(t, cfg).where(F.col("status") == cfg.active_status)
    return active.select("customer_code", churn_score(model).alias("churn_score"))


def churn_holdout_auc(t: Tables, cfg: ReportSettings = DEFAULT_SETTINGS, seed: int = 7) -> float:
    """Area under the ROC curve of the churn model on a held-out fifth of the labelled customers."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = labelled_customers(t, cfg)
    train, test = data.randomSplit([0.8, 0.2], seed=seed)
    scored = test.withColumn("score", churn_score(churn_pipeline().fit(train)))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score").evaluate(scored)
