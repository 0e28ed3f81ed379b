"""A worked example of the sales reports, built row by row (all values are made up for
the test), with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from salesmart.config import ReportSettings
from salesmart.plans import bridge, categories, customers, pricing, runs, sales, sellout
from salesmart.sources.tables import Tables

D2, D3 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
TS = dt.datetime(2026, 3, 3, 20, 0)


@pytest.fixture(scope="module")
def t(spark):
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    inv_schema = (
        "invoice_date date, invoice_no string, order_no string, customer_code string, customer_name string, "
        "employee_id string, product_code string, item_code string, description string, uom string, "
        "quantity decimal(18,4), amount decimal(18,4), item_type string, exported_at timestamp, "
        "source_file string, source_row long"
    )

    def inv(day, no, so, cust, code, amount, item_type, row):
        desc = "Tea" if code == "SKU2" else "Crackers"
        amt = None if amount is None else Decimal(amount)
        return (day, no, so, cust, "doc name", "R1", code, code, desc, "Case", Decimal(1), amt, item_type, TS, "f1", row)

    invoices = [
        inv(D2, "INV1", "SO1", "C1", "SKU1", 224, "ITEM", 1),
        inv(D2, "INV1", "SO1", "C1", "SKU1", 24, "ITM_SALES_TAX", 2),
        inv(D2, "INV2", "SO2", "C1", "SKU1_old", 112, None, 3),
        inv(D3, "INV3", "SO3", "C1", "SKU1", 560, "ITEM", 4),
        inv(D3, "INV4", "SO4", "C9", "SKU2", 50, "ITEM", 5),
        inv(dt.date(2026, 4, 1), "INV5", "SO5", "C1", "SKU1", 112, "ITEM", 6),
        inv(D3, "INV6", "SO6", "C1", "SKU1", None, "ITEM", 7),
    ]
    ret_schema = (
        "return_date date, return_no string, customer_code string, customer_name string, employee_id string, "
        "product_code string, description string, facility string, uom string, quantity decimal(18,4), "
        "amount decimal(18,4), return_type string, exported_at timestamp, source_file string, source_row long"
    )
    returns = [
        (D3, no, "C1", "n", "R1", "SKU1", desc, fac, "Case", Decimal(q), Decimal(a), rtype, TS, "r1", i)
        for i, (no, fac, a, desc, q, rtype) in enumerate([
            ("RET1", "Main BO", 50, "Crackers", 3, "BAD_ORDER"),
            ("RET2", "Virtual", 100, "Crackers", -3, None),
            ("RET3", "WH_FG", 70, "Crackers", 1, "CUSTOMER_RETURN"),
            ("RET4", "Main FG", 30, None, 1, "QC_RETURN"),
            ("RET5", "Main FG", 10, "Crackers", 1, "PULL_OUT"),
        ])
    ]
    orders = [
        (D2, so, "C1", "SKU1", "Crackers", Decimal(a), st, TS, "o1", i)
        for i, (so, a, st) in enumerate([("SO1", 200, "Invoiced"), ("SO3", 500, "Invoiced"), ("SO7", 100, "Open")])
    ]
    customers = [("C1", "Customer One", "Retail", "KA", "R1", "Rep One", "North", "B", "City", "Prov", "Booking",
                  "Active/Approved", "Urban", "1/5/2024", 1)]
    prices = [
        ("SKU1", "Crackers", "Case", Decimal(100), "Retail", "BOOKING"),
        ("SKU1", "Crackers", "Case", Decimal(90), "BEV Dealer", "BOOKING"),
        ("SKU1", "Crackers", "Case", Decimal(110), "Retail", "VAN(EXTRUCK)"),
        ("SKU1", "Crackers", "Piece", Decimal(5), None, None),
    ]
    return Tables(spark, None, {
        "invoice_lines": df(invoices, inv_schema),
        "return_lines": df(returns, ret_schema),
        "order_lines": df(orders, "order_date date, order_no string, customer_code string, product_code string, "
                                  "description string, amount decimal(18,4), status string, exported_at timestamp, "
                                  "source_file string, source_row long"),
        "customers": df(customers, "customer_code string, customer_name string, classification string, "
                                   "key_account string, rep_id string, rep_name string, branch string, barangay string, "
                                   "city string, province string, rtm_model string, status string, "
                                   "retail_environment string, created_date string, source_row long"),
        "categories": df([("SKU1", "Crackers", "Snacks", None, None)],
                         "product_code string, description string, category string, brand string, maintained_by string"),
        "supervisors": df([("R1", "FS One")], "rep_id string, supervisor string"),
        "calendar": df([(D2, "Week 1"), (D3, "Week 1")], "date date, week string"),
        "corrections": df([("INV3_SKU1", None, "c", TS, None, None, "log", 6), (None, "RET5_SKU1", "c", TS, None, None, "log", 7)],
                          "invoice_key string, return_key string, clerk string, logged_at timestamp, reason string, "
                          "flag string, source_file string, source_row long"),
        "prices": df(prices, "product_code string, description string, uom string, price decimal(18,4), "
                             "customer_class string, customer_channel string"),
    })


def test_net_invoiced_rows(t):
    rows = sorted(
        ((r["date"], r["customer_code"], r["product_code"], r["category"], r["volume"], r["net_value"],
          r["good_returns"], r["bad_returns"]) for r in sales.net_invoiced(t).collect()),
        key=repr,
    )
    def d(v):
        return Decimal(v).quantize(Decimal("0.000001"))

    assert rows == sorted([
        (D2, "C1", "SKU1", "Snacks", 2.0, d(224), d(0), d(0)),
        (D2, "C1", "SKU1", None, 1.0, d(112), d(0), d(0)),
        (D3, "C1", "SKU1", "Snacks", 0.0, d(0), d(0), d(0)),
        (D3, "C1", "SKU1", "Snacks", -1.5, d(-168), d(112), d(56)),
        (D3, "C9", "SKU2", None, 0.0, d(50), d(0), d(0)),
    ], key=repr)


def test_totals_and_other_reports(t):
    totals = {r["report"]: r for r in sales.report_totals(t).collect()}
    assert totals["net_invoiced"]["volume"] == 1.5
    assert totals["net_invoiced"]["value"] == Decimal(218)
    assert (totals["net_invoiced"]["good_returns"], totals["net_invoiced"]["bad_returns"]) == (112, 56)
    assert totals["served_invoice"]["value"] == Decimal(386)
    assert sales.served_invoice(t).count() == 4
    orders = sales.sales_orders(t).collect()
    assert [(r["value"], r["volume"]) for r in orders] == [(Decimal(224), 2.0)]


def test_month_end_keeps_wrong_documents_and_legacy_codes(t, scratch_dir):
    """INV3 (560) and RET5 (11.20 with VAT) are logged as wrong, SKU1_old has no price of its own."""
    rows = {(r["date"], r["product_code"], r["net_value"], round(r["volume"], 9)) for r in runs.net_invoiced_for_month(t, "2026-03").collect()}
    assert rows == {
        (D2, "SKU1", Decimal(224), 2.0), (D2, "SKU1_old", Decimal(112), 0.0), (D3, "SKU1", Decimal(560), 5.0),
        (D3, "SKU2", Decimal(50), 0.0), (D3, "SKU1", Decimal(0), 0.0), (D3, "SKU1", Decimal("-179.2"), -1.6),
    }
    controls = {r["report"]: (r["row_count"], r["value_total"]) for r in runs.month_end_close(t, "2026-03", f"{scratch_dir}/golden-month").collect()}
    assert controls == {"net_invoiced": (6, Decimal("766.8")), "standard_price_list": (1, Decimal(112)), "van_price_list": (1, Decimal("123.2"))}


def test_month_end_bridge(t):
    row = bridge.month_end_bridge(t).where("branch = 'North'").first()
    # SKU2 was sold to a customer without a branch. Each step moves one kind of line.
    assert (row["daily_value"], row["uncorrected_value"], row["month_end_value"]) == (Decimal(168), Decimal("716.8"), Decimal("716.8"))
    assert [round(row[f"{form}_volume"], 6) for form in ("daily", "uncorrected", "month_end")] == [1.5, 6.4, 5.4]


def test_customer_list_settings(t, spark):
    later = spark.createDataFrame([("C1", "Customer One B", "Retail", "KA", "R1", "Rep One", "North", "B", "City", "Prov", "Booking",
                                    "Active/Approved", "Urban", "2/5/2024", 2)], t.customers.schema)
    both = t.with_table("customers", t.customers.unionByName(later)).with_table(
        "routes", spark.createDataFrame([], "customer_code string, route_code string")).with_table(
        "account_groups", spark.createDataFrame([(3, "Retail", "Small")], "source_row long, classification string, account_group string"))
    pick = lambda **settings: [(r["customer_name"], r["account_group"]) for r in customers.customer_master_list(both, ReportSettings(**settings)).collect()]
    assert pick() == [("Customer One", "Small")]
    assert pick(keep_customer="latest") == [("Customer One B", "Small")]
    assert pick(house_accounts=("C1",)) == [("Customer One", "H ACCT")]
    assert pick(house_accounts=("C2",)) == [("Customer One", "Small")]


def test_price_lists(t):
    m0 = [tuple(r)[2:] for r in pricing.standard_price_list(t).collect()]
    m3 = [tuple(r)[2:] for r in pricing.van_price_list(t).collect()]
    assert m0 == [(Decimal("112"), Decimal(0), Decimal("5.6"))]
    assert m3 == [(Decimal("123.2"), Decimal(0), Decimal(0))]


def test_missing_categories(t):
    assert sorted(r["product_code"] for r in categories.missing_categories(t).collect()) == ["SKU1_old", "SKU2"]


def test_second_description_doubles_report_rows(t, spark):
    extra = spark.createDataFrame(
        [("SKU1", "Crackers 2", "Case", Decimal(100), "Retail", "BOOKING")], t.prices.schema
    )
    fanned = t.with_table("prices", t.prices.unionByName(extra))
    # Four report rows carry SKU1 once '_old' is stripped; each is doubled.
    assert sales.net_invoiced(fanned).count() == sales.net_invoiced(t).count() + 4
    unique = sales.net_invoiced(fanned, ReportSettings(unique_price=True))
    assert unique.count() == sales.net_invoiced(t).count()


def test_sellout_signs_and_filters(t):
    rows = sellout.net_sellout(t).collect()
    returns = sorted((r["document_number"], r["quantity"]) for r in rows if r["document_number"].startswith("RET"))
    assert returns == [("RET1", -3), ("RET2", -3), ("RET4", -1), ("RET5", -1)]
    assert any(r["document_number"] == "INV3" for r in rows)
    assert sum(1 for r in rows if r["document_number"] == "INV1") == 1
    tokened = sellout.net_sellout(t, ReportSettings(sellout_token="old")).collect()
    assert {r["product_code"] for r in tokened} == {"SKU1_old"}
