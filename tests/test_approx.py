"""Approximate queries against exact brute-force answers, within their stated error."""

from __future__ import annotations

import math

from helpers import duckdb_rows
from bazaar.operators.orders import VALID_ORDERS_SQL
from bazaar.plans import analyses


def test_distinct_customers_within_error(spark, odd_dir):
    got = {(r["year"], r["month"]): r["approx_customers"] for r in
           analyses.approx_distinct_customers_by_month(spark, odd_dir).collect()}
    exact = dict(((y, m), n) for y, m, n in duckdb_rows(odd_dir, f"""
        WITH {VALID_ORDERS_SQL}
        SELECT CAST(year(purchase_ts) AS INT), CAST(month(purchase_ts) AS INT),
               count(DISTINCT customer_id) FROM valid_orders GROUP BY 1, 2"""))
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_order_value_quantiles_within_rank_error(spark, odd_dir):
    got = {(r["year"], r["month"]): r for r in
           analyses.approx_order_value_quantiles(spark, odd_dir).collect()}
    values = duckdb_rows(odd_dir, f"""
        WITH {VALID_ORDERS_SQL}
        SELECT CAST(year(v.purchase_ts) AS INT), CAST(month(v.purchase_ts) AS INT),
               p.order_id, sum(p.payment_value)
        FROM (SELECT DISTINCT * FROM order_payments) p JOIN valid_orders v USING (order_id)
        GROUP BY 1, 2, 3""")
    by_month: dict = {}
    for y, m, _, v in values:
        by_month.setdefault((y, m), []).append(v)
    assert got.keys() == by_month.keys()
    for k, vals in by_month.items():
        vals.sort()
        n = len(vals)
        assert got[k]["orders"] == n
        slack = math.ceil(0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[k][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_top_sellers_exact_threshold(spark, odd_dir):
    got = {r["seller_id"]: r["est_lines"] for r in
           analyses.approx_top_sellers(spark, odd_dir).collect()}
    counts = duckdb_rows(odd_dir, "SELECT seller_id, count(*) FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1")
    n = sum(c for _, c in counts)
    for seller, c in counts:
        if c >= 0.01 * n:
            assert abs(got[seller] - c) <= 0.001 * n
        elif c < 0.009 * n:
            assert seller not in got
