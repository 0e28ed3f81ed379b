"""Rebuilt and published reports against the reports themselves."""

import datetime as dt
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from salesmart.functions.expressions import written_date
from salesmart.plans import backfill, exports, sales, sellout
from salesmart.sources.csv_files import WRITE_OPTIONS, read_csv
from salesmart.sources.tables import open_tables

FIRST, LAST = dt.date(2026, 1, 20), dt.date(2026, 1, 22)


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_each_date_sees_its_own_exports_and_its_months_log(spark, scratch_dir):
    t, out = open_tables(spark, str(data_dir() / "sf0.01")), f"{scratch_dir}/backfill-{uuid.uuid4().hex}"
    controls = {(r["report_date"], r["report"]): (r["row_count"], r["value_total"]) for r in backfill.backfill_daily_reports(t, out, "1.20.26", "01.22.26").collect()}
    assert {d for d, _ in controls} == {FIRST, dt.date(2026, 1, 21), LAST}
    for day in (FIRST, LAST):
        alone = t
        for name in backfill.EXPORTS:
            alone = alone.with_table(name, t[name].where(written_date("exported_at") == F.lit(day)))
        alone = alone.with_table("corrections", t.corrections.where(F.date_format(written_date("logged_at"), "yyyy-MM") == "2026-01"))
        for name, report in {"net_invoiced": sales.net_invoiced, "served_invoice": sales.served_invoice,
                             "sales_orders": sales.sales_orders, "net_sellout": sellout.net_sellout}.items():
            expected = report(alone)
            written = spark.read.parquet(f"{out}/{name}").where(F.col("report_date") == F.lit(day)).select(expected.columns)
            assert _rows(written) == _rows(expected), (day, name)
            assert controls[day, name][0] == expected.count()


def test_rebuilding_a_date_replaces_it_alone_and_clears_it_if_empty(spark, scratch_dir):
    t, out = open_tables(spark, str(data_dir() / "sf0.001")), f"{scratch_dir}/backfill-{uuid.uuid4().hex}"
    whole = {tuple(r) for r in backfill.backfill_daily_reports(t, out, FIRST, LAST).collect()}
    assert {tuple(r) for r in backfill.backfill_daily_reports(t, out, FIRST, FIRST).collect()} == {r for r in whole if r[0] == FIRST}
    kept = lambda: {r[0] for r in spark.read.parquet(f"{out}/served_invoice").select("report_date").distinct().collect()}
    before = kept()
    assert FIRST in before and len(before) > 1
    taxed = t.with_table("invoice_lines", t.invoice_lines.withColumn("item_type", F.lit("ITM_SALES_TAX")))
    again = {r["report"]: (r["row_count"], r["value_total"]) for r in backfill.backfill_daily_reports(taxed, out, FIRST, FIRST).collect()}
    assert again["served_invoice"] == (0, 0)
    assert kept() == before - {FIRST}


def test_unreadable_dates_are_refused():
    assert backfill.as_date("1.20.25") == backfill.as_date("01.20.25") == dt.date(2025, 1, 20)
    with pytest.raises(ValueError):
        backfill.as_date("20.1.25")


def test_published_files_hold_the_reports(spark, scratch_dir):
    t, out = open_tables(spark, str(data_dir() / "sf0.001")), f"{scratch_dir}/files-{uuid.uuid4().hex}"
    contents = {(r["report"], r["header"]): r for r in exports.publish_sales_reports(t, LAST, out).collect()}
    report = sales.net_invoiced_rows(t)
    headers = exports.REPORT_HEADERS["net_invoiced"]
    assert [contents["net_invoiced", h]["position"] for h in headers] == list(range(1, 23))
    for column, header in zip(report.columns, headers, strict=True):
        assert contents["net_invoiced", header]["filled"] == report.where(F.col(column).cast("string") != "").count()
    total = float(report.agg(F.sum("net_value")).first()[0])
    assert contents["net_invoiced", "Net Value"]["total"] == pytest.approx(total) and contents["net_invoiced", "Week"]["total"] is None
    text = lambda df, c: sorted(str(r[0]) for r in df.select(F.col(f"`{c}`")).collect())
    files = read_csv(spark, f"{out}/net_invoiced/report_date={LAST}")
    assert text(files, "Sold To Customer Name") == text(report, "customer_name")


def test_text_comes_back_from_csv_unchanged(spark, scratch_dir):
    texts = [None, "", " ", "  ANA  ", "a,b", '"', '""', 'a"b', "\\", 'a\\"', "\n", "a\r\nb", "\r", "\tx\t", "ñé", "# no", "\\N", "null", " ", "x\x00"]
    rows = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in texts for b in texts)]
    path = f"{scratch_dir}/csv-{uuid.uuid4().hex}"
    spark.createDataFrame(rows, "n int, a string, b string").write.options(**WRITE_OPTIONS).csv(path)
    assert sorted((int(r["n"]), r["a"], r["b"]) for r in read_csv(spark, path).collect()) == rows


def test_published_files_are_packed_unless_told_otherwise(spark, scratch_dir):
    t = open_tables(spark, str(data_dir() / "sf0.001"))
    found = {}
    for compression in ("gzip", "none"):
        out = f"{scratch_dir}/packed-{uuid.uuid4().hex}"
        contents = exports.publish_sales_reports(t, LAST, out, compression=compression)
        files = [f for name in ("net_invoiced", "served_invoice", "sales_orders") for f in Path(out, name).rglob("part-*")]
        assert {f.name.endswith(".csv.gz") for f in files} == {compression == "gzip"}
        rows = {(r["report"], r["position"]): (r["header"], r["filled"], r["total"] and round(r["total"], 4)) for r in contents.collect()}
        found[compression] = sum(f.stat().st_size for f in files), rows
    assert found["gzip"][1] == found["none"][1]
    assert 3 * found["gzip"][0] < found["none"][0]
