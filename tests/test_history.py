"""As-of lookups and linked accounts against brute force on small rows built by the tests."""

import datetime as dt
import random

from salesmart.operators.asof import as_of_join
from salesmart.plans import accounts, categories
from salesmart.plans.accounts import duplicate_customer_accounts
from salesmart.schemas import CUSTOMERS
from salesmart.sources.tables import Tables

DAY = dt.date(2026, 1, 1)


def test_as_of_join_takes_the_latest_entry_up_to_the_day(spark):
    rng = random.Random(2)
    day = lambda: DAY + dt.timedelta(rng.randrange(30))
    rows = [(i, rng.choice(["a", "a", "b", None]), rng.choice([1, 2, None]), day()) for i in range(300)]
    history = [(rng.choice(["a", "b", None]), rng.choice([1, 2]), day(), rng.randrange(99)) for _ in range(40)]
    joined = as_of_join(spark.createDataFrame(rows, "id int, k string, n int, day date"),
                        spark.createDataFrame(history, "k string, n int, day date, v int"), ["k", "n"], "day", "v")
    expected = set()
    for i, k, n, d in rows:
        found = [(hd, v) for hk, hn, hd, v in history if hk is not None and (hk, hn) == (k, n) and hd <= d]
        expected.add((i, k, n, d, max(found)[1] if found else None))
    assert {tuple(r) for r in joined.collect()} == expected


def _one_apart(a, b):
    if a == b:
        return True
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_duplicate_accounts_equal_all_pairs(spark):
    rng = random.Random(3)
    name = lambda: rng.choice(["", " "]) + "".join(rng.choice("aAñb ") for _ in range(rng.randint(0, 7))) + rng.choice(["", "\t "])
    rows, expected_accounts = [], {}
    for i in range(400):
        code, rep, title = f"C{i:03}", rng.choice(["R1", "R1", "R2", None]), name()
        # An earlier row of each account must not count.
        rows += [(code, "old " + title, "R9", "1/1/2024", 1), (code, title, rep, "02/1/2024", 2)]
        expected_accounts[code] = (title, rep, " ".join(title.lower().split()))
    table = spark.createDataFrame(rows, "customer_code string, customer_name string, rep_id string, created_date string, source_row long")
    got = {tuple(r) for r in duplicate_customer_accounts(Tables(spark, None, {"customers": table.repartition(7)})).collect()}
    group = {c: c for c, (_, rep, plain) in expected_accounts.items() if rep and plain}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if group[a] < group[b] and expected_accounts[a][1] == expected_accounts[b][1] and _one_apart(expected_accounts[a][2], expected_accounts[b][2]):
                    group[b], changed = group[a], True
                    continue
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    assert got == {(c, expected_accounts[c][0], g, sizes[g]) for c, g in group.items() if sizes[g] > 1}
    assert set(CUSTOMERS.names) >= set(table.columns)
    assert spark.range(1).select(accounts.comparable_name(categories.F.lit(" A \t b\n"))).first()[0] == "a b"


def test_near_names_are_linked_without_a_join(spark):
    names = [("R1", "ana", "A"), ("R1", "anna", "B"), ("R1", "anne", "C"), ("R1", "nna", "D"), ("R2", "ana", "E"), ("R2", "x", "F"), ("R2", "y", "G")]
    links = accounts.near_names(spark.createDataFrame(names, "rep string, name string, node string"), "rep", "name", "node")
    assert {frozenset(r) for r in links.collect()} == {frozenset(p) for p in ("AB", "AD", "BC", "BD", "FG")}
    # The list of shortened names is far longer than the names, so a join could broadcast too much.
    assert "Join" not in links._jdf.queryExecution().executedPlan().toString()


def test_snapshot_changes_pair_repeated_rows(spark):
    columns = "product_code string, description string, category string, brand string"
    before = [("A", "a", "x", None), ("A", "a", "x", None), ("A", "a", "new", "b"), ("B", None, "", None), (None, "n", "x", None), ("D", "d", "x", None)]
    after = [("A", "a", "new", None), ("A", "a", "new", None), ("A", "a", "new", "b"), ("B", None, None, None), (None, "n", "X", None), ("D", "d", "x", None), ("C", "c", "new", None)]
    changes = categories.snapshot_changes(spark.createDataFrame(before, columns), spark.createDataFrame(after, columns))
    assert changes.columns == ["product_code", "change", "old_category", "category", "old_description", "description"]
    assert sorted(map(tuple, changes.collect()), key=str) == sorted([
        ("A", "changed", "x", "new", "a", "a"), ("A", "changed", "x", "new", "a", "a"), ("B", "changed", "", None, None, None),
        (None, "changed", "x", "X", "n", "n"), ("C", "added", None, "new", None, "c")], key=str)
    same = spark.createDataFrame(after, columns)
    assert categories.snapshot_changes(same, same).collect() == []
