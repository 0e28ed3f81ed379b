"""Streaming jobs over small export files built by the test: results after a stop, a
restart and a re-delivered file equal the batch answer."""

import datetime as dt
import tempfile
from decimal import Decimal

from salesmart.schemas import CORRECTIONS, INVOICE_LINES, RETURN_LINES
from salesmart.streaming import sales_streams


def _inv(day, no, cust, code, amount, item_type, row, exported):
    return (day, no, "SO1", cust, "n", "R1", code, "I" + code, "d", "Case", Decimal(2),
            None if amount is None else Decimal(amount), item_type, exported, "f1", row)


D1, D2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
E1, E2 = dt.datetime(2026, 3, 1, 20), dt.datetime(2026, 3, 2, 20)
# Made-up invoice lines: a tax line, a null amount, a null customer, a copy of row 2.
BATCH_1 = [_inv(D1, "A", "C1", "P1", 10, "ITEM", 1, E1), _inv(D1, "A", "C1", "P2", 5, None, 2, E1),
           _inv(D1, "A", "C1", "P2", 5, None, 2, E1), _inv(D1, "A", "C1", "T", 1.8, "ITM_SALES_TAX", 3, E1)]
BATCH_2 = [_inv(D2, "B", None, "P1", 7, "ITEM", 4, E2), _inv(D2, "B", "C2", "P1", None, "ITEM", 5, E2)]


def test_served_by_day_survives_restart_and_redelivery(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    inbox, table, ckpt = f"{base}/inbox", f"{base}/table", f"{base}/ckpt"

    def deliver(rows, name):
        spark.createDataFrame(rows, INVOICE_LINES).coalesce(1).write.parquet(f"{inbox}/{name}")

    deliver(BATCH_1, "0001")
    sales_streams.served_by_day(spark, f"{inbox}/*/*.parquet", table, ckpt, max_files_per_trigger=1).awaitTermination()
    deliver(BATCH_1[:2], "0002-again")
    deliver(BATCH_2, "0003")
    sales_streams.served_by_day(spark, f"{inbox}/*/*.parquet", table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = {(r["invoice_date"], r["customer_code"]): (r["lines"], r["amount"]) for r in spark.read.parquet(table).collect()}
    assert got == {(D1, "C1"): (2, Decimal(15)), (D2, None): (1, Decimal(7)), (D2, "C2"): (1, Decimal(0))}


def test_sellout_totals_from_two_streams(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    returns = [
        (D1, "R1", "C1", "n", "R1", "P1", "d", "Main BO", "Case", Decimal(3), Decimal(1), "BAD_ORDER", E1, "r", 1),
        (D1, "R2", "C1", "n", "R1", "P1", "d", "Main BO", "Case", Decimal(-2), Decimal(1), None, E1, "r", 2),
        (D1, "R3", "C1", "n", "R1", "P1", "d", "Main BO", "Case", Decimal(9), Decimal(1), "CUSTOMER_RETURN", E1, "r", 3),
    ]
    spark.createDataFrame(BATCH_1, INVOICE_LINES).write.parquet(f"{base}/inv/0001")
    spark.createDataFrame(returns, RETURN_LINES).write.parquet(f"{base}/ret/0001")
    q = sales_streams.sellout_totals(
        spark, f"{base}/inv/*/*.parquet", f"{base}/ret/*/*.parquet", f"{base}/table", f"{base}/ckpt"
    )
    q.awaitTermination()
    got = {(r["transaction_date"], r["product_code"]): (r["quantity"], r["lines"])
           for r in spark.read.parquet(f"{base}/table").collect()}
    assert got == {(D1, "IP1"): (Decimal(2), 1), (D1, "IP2"): (Decimal(4), 2), (D1, "P1"): (Decimal(-5), 2)}


def test_daily_closing_ignores_days_still_open(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    rows = BATCH_1 + BATCH_2 + [_inv(dt.date(2026, 3, 9), "C", "C1", "P1", 4, "ITEM", 9, dt.datetime(2026, 3, 9, 20))]
    spark.createDataFrame(rows, INVOICE_LINES).write.parquet(f"{base}/inbox/0001")
    sales_streams.daily_served_closing(
        spark, f"{base}/inbox/*/*.parquet", f"{base}/table", f"{base}/ckpt", lateness="2 days"
    ).awaitTermination()
    got = {r["invoice_date"]: (r["amount"], r["lines"]) for r in spark.read.parquet(f"{base}/table").collect()}
    assert got == {D1: (Decimal(20), 3), D2: (Decimal(7), 2)}


def test_line_exported_long_after_the_others_still_counts(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    run = lambda: sales_streams.served_by_day(spark, f"{base}/inbox/*/*.parquet", f"{base}/table", f"{base}/ckpt").awaitTermination()
    late = [_inv(D1, "L", "C1", "P3", 3, "ITEM", 9, dt.datetime(2026, 1, 1))]
    for name, rows in (("1", BATCH_1), ("2", BATCH_2), ("3", late + late)):
        spark.createDataFrame(rows, INVOICE_LINES).write.parquet(f"{base}/inbox/{name}")
        run()
    got = {(r["invoice_date"], r["customer_code"]): r["amount"] for r in spark.read.parquet(f"{base}/table").collect()}
    assert got[D1, "C1"] == Decimal(18)


def test_net_sales_withdraw_wrong_documents_in_any_order(spark):
    """A day whose lines are all withdrawn disappears; a key logged twice withdraws once."""
    returns = [(D1, "R1", "C1", "n", "R1", "P1", "d", fac, "Case", Decimal(1), Decimal(a), None, E1, "r", i)
               for i, (fac, a) in enumerate([("Main BO", 10), ("Virtual", 20), ("WH_FG", 70)])]
    log = lambda *keys: spark.createDataFrame([(i, r, "c", E1, None, None, "l", n) for n, (i, r) in enumerate(keys)], CORRECTIONS)
    data = {
        "inv1": ("inv", spark.createDataFrame(BATCH_1, INVOICE_LINES)), "inv2": ("inv", spark.createDataFrame(BATCH_2, INVOICE_LINES)),
        "ret": ("ret", spark.createDataFrame(returns, RETURN_LINES)),
        "log1": ("log", log(("A_P2", None), ("A_P2", None), (None, None))), "log2": ("log", log(("B_P1", "R9_P1"))),
    }
    for order in (["inv1", "ret", "log1", "inv2", "log2"], ["log2", "log1", "ret", "inv2", "inv1"]):
        base = tempfile.mkdtemp(prefix="net-")
        for name in order:
            kind, rows = data[name]
            rows.write.parquet(f"{base}/{kind}/{name}")
            sales_streams.live_net_sales(spark, *(f"{base}/{k}/*/*.parquet" for k in ("inv", "ret", "log")), f"{base}/table", f"{base}/ckpt").awaitTermination()
        got = [tuple(r) for r in sales_streams.current_net_sales(spark, f"{base}/table").collect()]
        assert got == [(D1, "C1", Decimal(10), Decimal("22.4"), Decimal("11.2"), Decimal("-23.6"))]
