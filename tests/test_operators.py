"""Building blocks against brute force on small rows built by the tests."""

import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions.expressions import parse_dotted, route_fields, stock_condition
from salesmart.operators.ranking import count_below, with_totals_before
from salesmart.operators.relational import keep_first, lookup_in_order
from salesmart.plans.pricing import named_price_reference


def test_count_below_matches_brute_force(spark):
    # A hot value held by a third of the rows, ties, negatives, decimals and nulls.
    values = [Decimal("5.5")] * 300 + [Decimal(i % 97) - Decimal("20.25") for i in range(600)] + [None] * 7
    df = spark.createDataFrame([(v,) for v in values], "m decimal(18,4)")
    got = {r["m"]: (r["rows"], r["below"]) for r in count_below(df, "m", ranges=8).collect()}
    present = [v for v in values if v is not None]
    counts = Counter(present)
    expected = {v: (c, sum(1 for x in present if x < v)) for v, c in counts.items()}
    assert got == expected


def test_totals_before_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(f"p{i:03}", Decimal(rng.choice([5, 5, rng.randint(1, 9999)]))) for i in range(700)]
    df = spark.createDataFrame(rows, "code string, m decimal(18,4)").repartition(5)
    for ranges in (2, 64):
        got = {r["code"]: (r["rows_before"], r["sum_before"]) for r in with_totals_before(df, "m", "code", ranges).collect()}
        expected, total = {}, Decimal(0)
        for place, (code, value) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0]))):
            expected[code] = (place, total)
            total += value
        assert got == expected


def test_keep_first_takes_first_in_order_with_nulls_last(spark):
    rows = [("a", None, 1, "x"), ("a", 3, 2, "y"), ("a", 3, 1, "z"), ("b", None, 5, "w"), ("b", None, 4, "v")]
    df = spark.createDataFrame(rows, "k string, d int, r int, v string")
    out = {r["k"]: r["v"] for r in keep_first(df, ["k"], [F.col("d"), F.col("r")]).collect()}
    assert out == {"a": "z", "b": "v"}


def test_stock_condition_cases(spark):
    cases = {"Main FG": "FG", "Virtual": "FG", "Virtual BO": "FG", "BO Virtual": "BO", "Main BO": "BO",
             "WH_FG": None, "fg": None, None: None, "Van 03 FG": "FG", "FGX BO": "BO"}
    df = spark.createDataFrame([(k,) for k in cases], "facility string")
    got = {r[0]: r[1] for r in df.select("facility", stock_condition("facility")).collect()}
    assert got == cases


def test_route_fields_cases(spark):
    cases = {
        "X1_TUE_WKLY": ("TUE", "WKLY", "F4"), "X2_MON_WK1_WK3": ("MON", "W1&W3", "F2"),
        "X3_WED_WK2_WK4": ("WED", "W2&W4", "F2"), "X4_FRI_WK1": ("FRI", "WK1", "F2"),
        "X5_SAT": ("SAT", "", ""), "X6": ("", "", ""), None: (None, None, None),
        "X7_THU_WK2_WKLY": ("THU", "WK2_WKLY", "F4"), "X8__WK1": ("", "WK1", "F2"),
    }
    df = spark.createDataFrame([(k,) for k in cases], "route_code string")
    fields = route_fields("route_code")
    got = {r[0]: tuple(r[1:]) for r in df.select("route_code", *fields.values()).collect()}
    assert got == cases


def test_price_reference_accepts_other_headers(spark):
    rows = lambda df: [(r["product_code"], None if r["case_price"] is None else float(r["case_price"])) for r in named_price_reference(df).collect()]
    assert rows(spark.createDataFrame([("x", "A", "7.5")], "note string, `SKU CODE` string, Case string")) == [("A", 7.5)]
    assert rows(spark.createDataFrame([(7, "n/a")], "`Product Code` int, price string")) == [("7", 0.0)]
    assert rows(spark.createDataFrame([("A",)], "product_code string")) == [("A", 0.0)]


def test_short_dates(spark):
    df = spark.createDataFrame([("3.5.26",), ("12.31.25",), ("x",)], "d string").select(parse_dotted("d").cast("string"))
    assert [r[0] for r in df.collect()] == ["2026-03-05", "2025-12-31", None]


def test_lookup_in_order_finds_every_match_and_spares_the_sort(spark):
    rows = spark.createDataFrame([(2, "a", 1), (1, "b", 2), (1, None, 3), (1, "a", 4), (1, "a", 4), (None, "c", 5)], "day int, code string, n int")
    names = spark.createDataFrame([("a", "A1"), ("a", "A2"), ("b", None), (None, "none"), ("d", "D")], "code string, name string")
    order = [F.col(c).asc_nulls_last() for c in ("day", "code")]
    found = lookup_in_order(rows, names, "code", ("day", "code")).orderBy(*order)
    assert found._jdf.queryExecution().executedPlan().toString().count("rangepartitioning") == 1
    expected = [
        (1, "a", 4, "A1"), (1, "a", 4, "A1"), (1, "a", 4, "A2"), (1, "a", 4, "A2"), (1, "b", 2, None), (1, None, 3, "none"),
        (2, "a", 1, "A1"), (2, "a", 1, "A2"), (None, "c", 5, None),
    ]
    got = [tuple(r) for r in found.collect()]
    assert [r[:2] for r in got] == [r[:2] for r in expected]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
