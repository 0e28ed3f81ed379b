"""Forecast and churn scores: exact fits on built series, held-out checks on the tables."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from salesmart.plans import forecast
from salesmart.plans.runs import latest_invoice_date
from salesmart.plans.sales import net_invoiced_rows
from salesmart.sources.tables import open_tables


def test_trend_fit_matches_least_squares(spark):
    # Two made-up weekly series: an exact line and a noisy one with a missing branch.
    rng = np.random.default_rng(3)
    rows = [("P1", "B1", w, 2.0 * w + 3.0) for w in range(10, 30)]
    noisy = [("P2", None, w, float(v)) for w, v in zip(range(5, 25), rng.normal(50, 10, 20))]
    df = spark.createDataFrame(rows + noisy, "product_code string, branch string, week_no int, volume double")
    fits = {r["product_code"]: r for r in forecast.fit_trend(df, half_life=5).collect()}
    for code, series in (("P1", rows), ("P2", noisy)):
        last = max(w for _, _, w, _ in series)
        xs = np.array([w - last for _, _, w, _ in series], dtype=float)
        ys = np.array([v for _, _, _, v in series])
        slope, intercept = np.polyfit(xs, ys, 1, w=np.sqrt(2 ** (xs / 5)))
        assert abs(fits[code]["slope"] - slope) < 1e-9
        assert abs(fits[code]["intercept"] - intercept) < 1e-9
    out = forecast.forecast_from(forecast.fit_trend(df.where("product_code = 'P1'")), 2).collect()
    assert np.allclose(sorted(r["forecast_volume"] for r in out), [2.0 * 30 + 3.0, 2.0 * 31 + 3.0])


def test_weekly_volume_fills_empty_weeks(spark):
    t = open_tables(spark, str(data_dir() / "sf0.01"))
    weekly = forecast.weekly_volume(t)
    spans = weekly.groupBy("product_code", "branch").agg(
        F.count(F.lit(1)).alias("n"), F.min("week_no").alias("lo"), F.max("week_no").alias("hi")
    )
    assert spans.where(F.col("n") != F.col("hi") - F.col("lo") + 1).count() == 0
    total = weekly.agg(F.sum("volume")).first()[0]
    expected = net_invoiced_rows(t).where(F.col("product_code").isNotNull()).agg(F.sum("volume")).first()[0]
    assert abs(total - expected) < 1e-6 * max(1.0, abs(expected))


def test_forecast_beats_naive_on_held_out_weeks(spark):
    t = open_tables(spark, str(data_dir() / "sf0.01"))
    row = forecast.forecast_backtest(t).first()
    assert row["weeks"] > 0
    assert row["wape"] < row["naive_wape"]


def test_churn_scores_every_active_customer_once(spark):
    t = open_tables(spark, str(data_dir() / "sf0.01"))
    scores = forecast.customer_churn_model(t)
    active = t.customers.groupBy("customer_code").agg(F.max_by("status", "source_row").alias("s")).where(
        "s = 'Active/Approved'"
    )
    assert scores.count() == active.count() == scores.select("customer_code").distinct().count()
    lo, hi = scores.agg(F.min("churn_score"), F.max("churn_score")).first()
    assert 0.0 <= lo <= hi <= 1.0


def test_churn_model_finds_customers_who_had_bought_little(spark):
    # Statuses made up for the test: those with fewer invoices before the cut-off are blocked.
    t = open_tables(spark, str(data_dir() / "sf0.01"))
    cut_off = latest_invoice_date(t) - dt.timedelta(days=forecast.OUTCOME_DAYS)
    bought = t.invoice_lines.where(F.col("invoice_date") <= cut_off).groupBy(F.col("customer_code").alias("c")).agg(F.count_distinct("invoice_no").alias("n"))
    middle = bought.agg(F.median("n")).first()[0]
    status = F.when(F.col("n") > middle, "Active/Approved").otherwise("Blocked/On hold")
    marked = t.customers.drop("status").join(bought, F.col("customer_code") == F.col("c"), "left").withColumn("status", status).drop("c", "n")
    marked = t.with_table("customers", marked.checkpoint())
    assert forecast.churn_holdout_auc(marked) > 0.8
    later = t.with_table("invoice_lines", t.invoice_lines.where(F.col("invoice_date") <= cut_off).unionByName(
        t.invoice_lines.where(F.col("invoice_date") == latest_invoice_date(t)).limit(1)))
    features = lambda x: sorted(map(repr, forecast.customer_features(x, days_back=forecast.OUTCOME_DAYS).select("customer_code", "recency_days", "invoices", "lines").collect()))
    assert features(later) == features(t)
