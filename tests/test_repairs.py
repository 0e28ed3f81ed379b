"""Null keys, numeric codes, time zones and stops between two writes."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from salesmart.plans.categories import apply_category_assignments
from salesmart.plans.quality import late_exported_lines
from salesmart.sources.tables import open_tables
from salesmart.streaming.sales_streams import DayTable
from tests.conftest import data_dir


def test_null_code_assignment_applies_once(spark):
    reference = spark.createDataFrame([("A", "a", None), (None, "x", "old")], "product_code string, description string, category string")
    answers = spark.createDataFrame([(None, "n", "Snacks", 1), ("B", "b", "Drinks", 2)], "product_code string, description string, category string, seq int")
    once = apply_category_assignments(reference, answers)
    twice = apply_category_assignments(once, answers)
    expected = {("A", "a", None), (None, "n", "Snacks"), ("B", "b", "Drinks")}
    assert {tuple(r) for r in once.collect()} == expected
    assert sorted(map(str, twice.collect())) == sorted(map(str, once.collect()))


def test_numeric_codes_load_as_text(spark):
    folder = tempfile.mkdtemp(prefix="codes-")
    spark.createDataFrame([(1001, "RTB1")], "customer_code long, route_code string").write.parquet(f"{folder}/routes.parquet")
    assert open_tables(spark, folder).routes.first()["customer_code"] == "1001"


def test_export_dates_do_not_depend_on_the_time_zone(spark):
    rows = lambda: sorted(map(str, late_exported_lines(open_tables(spark, str(data_dir() / "sf0.001"))).collect()))
    utc = rows()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Manila")
    try:
        assert rows() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_codes_stored_as_numbers_in_some_files_load_as_text(spark):
    folder = tempfile.mkdtemp(prefix="codes-")
    write = lambda rows, kind: spark.createDataFrame(rows, f"customer_code {kind}, route_code string").write.mode("append").parquet(f"{folder}/routes.parquet")
    write([(1001, "RTB1")], "long")
    write([("1001", "RTB2"), ("A 1", None)], "string")
    write([(123456789012345.0, "RTB3"), (7.5, "RTB4"), (None, "RTB5")], "double")
    got = {(r["customer_code"], r["route_code"]) for r in open_tables(spark, folder).routes.collect()}
    assert got == {("1001", "RTB1"), ("1001", "RTB2"), ("A 1", None), ("123456789012345", "RTB3"), ("7.5", "RTB4"), (None, "RTB5")}


def test_stop_at_any_point_of_a_batch_loses_no_row(spark, monkeypatch):
    folder, day, other = tempfile.mkdtemp(prefix="sink-"), dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    rows = lambda data: spark.createDataFrame(data, "day date, customer string, amount int")
    total = lambda received: received.groupBy("day", "customer").agg(F.sum("amount").alias("amount"))
    sink = DayTable(f"{folder}/table", f"{folder}/received", "day", total)
    table = lambda: {(r["day"], r["customer"], r["amount"]) for r in spark.read.parquet(f"{folder}/table").collect()}
    sink(rows([(day, "A", 1), (day, "B", 2), (other, "C", 3)]), 0)
    update = rows([(day, "A", 5), (other, "C", 1)])
    # A stop after the rows are stored, and one after only one of two days was replaced.
    sink.store(update, 1)
    sink(update, 1)
    expected = {(day, "A", 6), (day, "B", 2), (other, "C", 4)}
    assert table() == expected
    rows([(day, "Z", 0)]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{folder}/table")
    sink(update, 1)
    assert table() == expected
