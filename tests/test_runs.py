"""Runs that write: partition replacement, idempotent reruns, snapshots and appends."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from salesmart.config import DEFAULT_SETTINGS
from salesmart.plans import categories, customers, exports, runs, sales
from salesmart.sources import landing
from salesmart.sources.sinks import write_partition
from salesmart.sources.tables import open_report_date, open_tables


def _root():
    return str(data_dir() / "sf0.001")


def test_daily_close_rerun_replaces_only_its_date(spark, scratch_dir):
    t = open_tables(spark, _root())
    out = f"{scratch_dir}/daily-{uuid.uuid4().hex}"
    day, other = dt.date(2026, 3, 20), dt.date(2026, 3, 19)
    runs.daily_close(t, DEFAULT_SETTINGS, other, out).collect()
    first = sorted(runs.daily_close(t, DEFAULT_SETTINGS, day, out).collect())
    again = sorted(runs.rerun_report_date(t, day, out).collect())
    assert first == again
    written = spark.read.parquet(f"{out}/net_invoiced")
    per_date = {r["report_date"]: r["count"] for r in written.groupBy("report_date").count().collect()}
    expected = sales.net_invoiced(t).count()
    assert per_date == {day: expected, other: expected}
    totals = {r["report"]: r for r in first}
    assert totals["net_invoiced"]["row_count"] == expected
    assert totals["customer_master_list"]["value_total"] is None
    controls = spark.read.parquet(f"{out}/controls/report_totals").where(F.col("report_date") == day)
    # Volumes are double sums, equal up to summation order.
    def rounded(rows):
        return sorted((r["report"], round(r["volume"], 6), r["value"], r["good_returns"], r["bad_returns"]) for r in rows)

    assert rounded(controls.collect()) == rounded(sales.report_totals(t).collect())


def test_rerun_after_log_change_matches_clean_run(spark, scratch_dir):
    t = open_tables(spark, _root())
    out_a = f"{scratch_dir}/a-{uuid.uuid4().hex}"
    out_b = f"{scratch_dir}/b-{uuid.uuid4().hex}"
    day = dt.date(2026, 3, 21)
    stale = t.with_table("corrections", t.corrections.where(F.lit(False)))
    runs.daily_close(stale, DEFAULT_SETTINGS, day, out_a).collect()
    rerun = sorted(runs.rerun_report_date(t, day, out_a).collect())
    clean = sorted(runs.daily_close(t, DEFAULT_SETTINGS, day, out_b).collect())
    assert rerun == clean


def test_month_end_keeps_legacy_codes_and_all_lines(spark, scratch_dir):
    t = open_tables(spark, _root())
    out = f"{scratch_dir}/me-{uuid.uuid4().hex}"
    rows = {r["report"]: r for r in runs.month_end_close(t, "2026-03", out).collect()}
    assert set(rows) == {"net_invoiced", "standard_price_list", "van_price_list"}
    month_rows = runs.net_invoiced_for_month(t, "2026-03")
    assert rows["net_invoiced"]["row_count"] == month_rows.count()
    assert month_rows.where(F.col("date") < dt.date(2026, 3, 1)).count() == 0


def test_category_upsert_is_idempotent(spark, scratch_dir):
    # Assignment answers are made up for the test.
    cats = spark.createDataFrame(
        [("A", "Apple", "Fruit", "b1", None), ("A", "Apple", "Fruit2", "b2", "x"), ("B", "Bean", " ", None, None)],
        "product_code string, description string, category string, brand string, maintained_by string",
    )
    answers = spark.createDataFrame(
        [("A", "Apple juice", " Drinks ", 1), ("B", "Bean", "   ", 2), ("C", "Corn", "Grain", 3), ("C", "Corn", "Cereal", 4)],
        "product_code string, description string, category string, seq long",
    )
    root = f"{scratch_dir}/cats-{uuid.uuid4().hex}"
    once = categories.publish_category_snapshot(cats, answers, root)
    twice = categories.publish_category_snapshot(once, answers, root)
    rows = sorted(tuple(r) for r in twice.collect())
    assert rows == sorted(tuple(r) for r in once.collect())
    assert rows == sorted([
        ("A", "Apple juice", "Drinks", "b1", None), ("A", "Apple juice", "Drinks", "b2", "x"),
        ("B", "Bean", " ", None, None), ("C", "Corn", "Cereal", None, None),
    ])


def test_customer_merge_replay_changes_nothing(spark, scratch_dir):
    t = open_tables(spark, _root())
    target = f"{scratch_dir}/cust-{uuid.uuid4().hex}"
    once = sorted(customers.merge_customer_snapshot(t.customers, target).collect())
    twice = sorted(customers.merge_customer_snapshot(t.customers, target).collect())
    assert once == twice
    assert len(once) == t.customers.select("customer_code").distinct().count()


def test_incremental_append_lands_each_line_once(spark, scratch_dir):
    t = open_tables(spark, _root())
    target = f"{scratch_dir}/append-{uuid.uuid4().hex}"
    lines = t.invoice_lines
    lo, hi = lines.agg(F.min("exported_at"), F.max("exported_at")).first()
    cut = lo + (hi - lo) / 2
    early, late = lines.where(F.col("exported_at") <= cut), lines.where(F.col("exported_at") >= cut)
    landing.append_new_lines(spark, early, target, 1)
    landing.append_new_lines(spark, early, target, 1)
    landing.append_new_lines(spark, late, target, 2)
    landing.append_new_lines(spark, late, target, 3)
    landed = landing.landed_lines(spark, target)
    assert landed.count() == lines.select("source_file", "source_row").distinct().count()
    assert landed.groupBy("source_file", "source_row").count().where("count > 1").count() == 0


def _history_rows(df):
    return sorted(map(repr, df.collect()))


def test_customer_history_never_touches_what_it_wrote(spark, scratch_dir):
    t = open_tables(spark, _root())
    root = f"{scratch_dir}/history-{uuid.uuid4().hex}"
    created = F.try_to_date(F.col("created_date"), "M/d/yyyy")
    customers.update_customer_history(t.customers.where(created < F.lit(dt.date(2023, 1, 1))), root)
    before = _history_rows(spark.read.parquet(f"{root}/versions/run=0"))
    final = _history_rows(customers.update_customer_history(t.customers, root))
    again = _history_rows(customers.update_customer_history(t.customers, root))
    assert final == again == _history_rows(customers.customer_history_versions(t))
    assert _history_rows(spark.read.parquet(f"{root}/versions/run=0")) == before


def test_customer_history_takes_snapshots_in_any_order_and_survives_a_stop(spark, scratch_dir, monkeypatch):
    # Made-up customer: B in the middle arrives last and splits the first version in two.
    columns = "customer_code string, created_date string, source_row long, customer_name string, rep_id string, status string, classification string, branch string"
    row = lambda day, n, name: ("C1", f"1/{day}/2026", n, name, "r", "s", None, "b")
    rows = [row(1, 1, "A"), row(9, 4, "A"), row(12, 5, "C"), row(5, 3, "B")]
    root = f"{scratch_dir}/history-{uuid.uuid4().hex}"
    customers.update_customer_history(spark.createDataFrame(rows[:3], columns), root)
    write = customers.write_snapshot

    def stop_before_the_mark(df, path, run, key):
        if path.endswith("finished"):
            raise RuntimeError("stopped")
        return write(df, path, run, key)

    late = spark.createDataFrame(rows[3:], columns)
    monkeypatch.setattr(customers, "write_snapshot", stop_before_the_mark)
    with pytest.raises(RuntimeError, match="stopped"):
        customers.update_customer_history(late, root)
    monkeypatch.undo()
    assert customers.stored_customer_history(spark, root).count() == 2
    found = sorted(tuple(r)[1:6] for r in customers.update_customer_history(late, root).collect())
    day = lambda d: dt.date(2026, 1, d)
    assert found == [(1, day(1), day(5), False, "A"), (2, day(5), day(9), False, "B"), (3, day(9), day(12), False, "A"), (4, day(12), None, True, "C")]


def test_failed_write_leaves_the_earlier_report(spark, scratch_dir):
    table = f"{scratch_dir}/report-{uuid.uuid4().hex}"
    rows = lambda: sorted((str(r["day"]), r["id"]) for r in spark.read.parquet(table).collect())
    write_partition(spark.range(3), table, "day", "a")
    write_partition(spark.range(1), table, "day", "b")
    with pytest.raises(Exception, match="broken"):
        write_partition(spark.range(2).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), table, "day", "a")
    assert rows() == [("a", 0), ("a", 1), ("a", 2), ("b", 0)]
    write_partition(spark.range(0), table, "day", "a")
    assert rows() == [("b", 0)]


def test_day_is_opened_closed_and_exported_under_its_headers(spark, scratch_dir):
    t, day = open_tables(spark, _root()), dt.date(2026, 3, 20)
    base = f"{scratch_dir}/day-{uuid.uuid4().hex}"
    landing.land_export_tables(t, day, base)
    write_partition(t.corrections, f"{base}/log", "month", "2026-03")
    write_partition(t.corrections.limit(0), f"{base}/log", "month", "2026-02")
    opened = open_report_date(spark, f"{base}/landed", _root(), f"{base}/log", day)
    assert opened.corrections.count() == t.corrections.count() and opened.order_lines.count() > 0
    runs.daily_close(opened, DEFAULT_SETTINGS, day, f"{base}/out")
    exports.export_reports(spark, f"{base}/out", day, f"{base}/export")
    for name, headers in exports.REPORT_HEADERS.items():
        written = spark.read.option("header", True).option("multiLine", True).csv(f"{base}/export/{name}/report_date=2026-03-20")
        assert tuple(written.columns) == headers
        assert written.count() == spark.read.parquet(f"{base}/out/{name}").count()


def test_sorted_reports_move_their_lines_once(spark):
    t = open_tables(spark, _root())
    for report in (sales.net_invoiced, sales.served_invoice, sales.sales_orders):
        plan = report(t)._jdf.queryExecution().executedPlan().toString()
        moved = [line for line in plan.splitlines() if "rangepartitioning" in line]
        # The lines are dealt out before the lookups widen them, so the sort on top has no exchange of its own.
        assert len(moved) == 1 and plan.index("rangepartitioning") > plan.index("Generate inline")
