"""Jobs without exact SQL, checked against brute force over the same tables: approximate
reach and quantiles within their stated bounds, frequent sets by enumeration, and the
k-means result as a fixed point."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from compare import duck
from conftest import data_dir
from salesmart import jobs


def _root():
    return str(data_dir() / "sf0.01")


def test_approx_distinct_customers_within_bounds(spark):
    exact = dict(duck(_root()).execute(
        "SELECT product_code, COUNT(DISTINCT customer_code) FROM invoice_lines "
        "WHERE item_type IS DISTINCT FROM 'ITM_SALES_TAX' AND product_code IS NOT NULL AND customer_code IS NOT NULL "
        "GROUP BY 1").fetchall())
    got = {r["product_code"]: r["customers_estimate"] for r in jobs.approx_distinct_customers_per_product(spark, _root()).collect()}
    assert set(got) == set(exact)
    for code, n in exact.items():
        if n <= 100:
            assert got[code] == n
        else:
            assert abs(got[code] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bounds(spark):
    totals = duck(_root()).execute(
        "SELECT CAST(date_trunc('month', MIN(invoice_date)) AS DATE) AS m, SUM(COALESCE(amount, 0)) FROM invoice_lines "
        "WHERE item_type IS DISTINCT FROM 'ITM_SALES_TAX' AND invoice_no IS NOT NULL GROUP BY invoice_no").fetchall()
    by_month = defaultdict(list)
    for m, total in totals:
        by_month[m].append(float(total))

    def q_at(values, p):
        p = min(max(p, 1e-12), 1.0)
        return values[math.ceil(p * len(values)) - 1]

    rows = jobs.approx_invoice_value_quantiles(spark, _root()).collect()
    assert len(rows) == 3 * len(by_month)
    for r in rows:
        values = sorted(by_month[r["month"]])
        assert r["invoices"] == len(values)
        assert q_at(values, r["q"] - 0.01) <= r["value"] <= q_at(values, r["q"] + 0.01)


def test_frequent_sets_match_enumeration(spark):
    pairs = duck(_root()).execute(
        "SELECT DISTINCT invoice_no, product_code FROM invoice_lines "
        "WHERE item_type IS DISTINCT FROM 'ITM_SALES_TAX' AND invoice_no IS NOT NULL AND product_code IS NOT NULL").fetchall()
    baskets = defaultdict(set)
    for inv, code in pairs:
        baskets[inv].add(code)
    counts = Counter()
    for items in baskets.values():
        ordered = sorted(items, key=lambda s: s.encode())
        for size in (1, 2, 3):
            counts.update("|".join(c) for c in combinations(ordered, size))
    n = len(baskets)
    expected = {k: v for k, v in counts.items() if v >= n * 0.01}
    got = {r["items"]: (r["baskets"], r["size"]) for r in jobs.frequent_product_sets(spark, _root()).collect()}
    assert {k: v[0] for k, v in got.items()} == expected
    assert all(v[1] == k.count("|") + 1 for k, v in got.items())
    pair_got = {(r["product_a"], r["product_b"]): r["invoices"] for r in jobs.basket_pair_counts(spark, _root()).collect()}
    pair_expected = {tuple(k.split("|")): v for k, v in counts.items() if k.count("|") == 1 and v >= 20}
    assert pair_got == pair_expected


def test_customer_clusters_are_a_fixed_point(spark):
    scores = {r["customer_code"]: (r["r_score"], r["f_score"], r["m_score"])
              for r in jobs.customer_rfm_scores(spark, _root()).collect()}
    rows = jobs.customer_clusters(spark, _root()).collect()
    assert {r["customer_code"] for r in rows} == set(scores)
    centres = {}
    for r in rows:
        centres[r["cluster"]] = (r["centre_r"], r["centre_f"], r["centre_m"])
    members = defaultdict(list)
    for r in rows:
        members[r["cluster"]].append(scores[r["customer_code"]])
    for c, pts in members.items():
        assert np.allclose(np.mean(np.array(pts, dtype=float), axis=0), centres[c])
    ids = sorted(centres)
    for r in rows:
        p = np.array(scores[r["customer_code"]], dtype=float)
        d = [float(((p - np.array(centres[c])) ** 2).sum()) for c in ids]
        best = ids[int(np.argmin(d))]
        assert r["cluster"] == best
