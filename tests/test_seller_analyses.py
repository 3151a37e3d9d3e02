"""Seller analyses against plain-Python brute force over rows built here.

One seller holds most item lines (a hot key), and the rows include repeated
lines, lines without a seller, an order of an unknown account, an order with
an invalid purchase time, one person behind two accounts, and a seller
listed with two states.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from bazaar.operators.sales import (delivery_delay_by_seller_state, seller_monthly_sales_growth,
                                    seller_repeat_buyers)
from bazaar.schemas import FEED_SCHEMAS
from helpers import normalized

FMT = "%Y-%m-%d %H:%M:%S"


def _build():
    rnd = random.Random(11)
    customers = [(f"c{i}", f"u{i}", "10000", "city", rnd.choice(["AA", "BB"])) for i in range(12)]
    customers.append(("c12", "u0", "10000", "city", "AA"))  # second account of person u0
    sellers = [("hot", "10000", "city", "AA"), ("s1", "10000", "city", "BB"),
               ("s2", "10000", "city", "AA"), ("s2", "10000", "city", "CC")]
    headers, items = [], []
    base = dt.datetime(2023, 1, 1)
    for o in range(90):
        oid = f"o{o:02d}"
        cust = f"c{rnd.randint(0, 12)}"
        buy = base + dt.timedelta(days=rnd.randint(0, 200), seconds=rnd.randint(0, 86399))
        delivered = buy + dt.timedelta(days=rnd.randint(1, 20))
        estimate = buy + dt.timedelta(days=rnd.randint(3, 12))
        status = rnd.choice(["delivered", "delivered", "delivered", "shipped"])
        headers.append((oid, cust, status, buy.strftime(FMT),
                        (buy + dt.timedelta(hours=3)).strftime(FMT), None,
                        delivered.strftime(FMT) if status == "delivered" else None,
                        estimate.strftime(FMT)))
        for line in range(1, rnd.randint(1, 3) + 1):
            seller = rnd.choice(["hot"] * 6 + ["s1", "s2", None])
            price = Decimal(rnd.randint(100, 5000)) / 100
            items.append((oid, line, f"p{rnd.randint(0, 5)}", seller, buy.strftime(FMT),
                          price, Decimal("1.00")))
    headers.append(("o90", "nobody", "delivered", "2023-02-01 10:00:00", "2023-02-01 11:00:00",
                    None, "2023-02-05 10:00:00", "2023-02-04 10:00:00"))  # unknown account
    headers.append(("o91", "c1", "delivered", "2023-02-30 10:00:00", "2023-03-01 11:00:00",
                    None, "2023-03-05 10:00:00", "2023-03-04 10:00:00"))  # invalid purchase
    items += [("o90", 1, "p1", "hot", "2023-02-01 10:00:00", Decimal("9.00"), Decimal("1.00")),
              ("o91", 1, "p1", "hot", "2023-03-01 10:00:00", Decimal("9.00"), Decimal("1.00"))]
    items.append(items[0])  # repeated line
    headers.append(headers[0])  # repeated header
    return customers, sellers, headers, items


def _frames(spark):
    customers, sellers, headers, items = _build()
    return {
        "customers": spark.createDataFrame(customers, FEED_SCHEMAS["customers"]),
        "sellers": spark.createDataFrame(sellers, FEED_SCHEMAS["sellers"]),
        "order_headers": spark.createDataFrame(headers, FEED_SCHEMAS["order_headers"]),
        "order_items": spark.createDataFrame(items, FEED_SCHEMAS["order_items"]),
    }, (customers, sellers, headers, items)


def _valid(customers, headers):
    accounts = {c[0] for c in customers}
    out = {}
    for h in set(headers):
        try:
            buy = dt.datetime.strptime(h[3], FMT)
        except ValueError:
            continue
        if h[1] in accounts:
            out[h[0]] = (h, buy)
    return out


@pytest.fixture(scope="module")
def feeds(spark):
    return _frames(spark)


def test_monthly_growth_equals_brute_force(spark, feeds):
    frames, (customers, _, headers, items) = feeds
    valid = _valid(customers, headers)
    sums: dict = {}
    for i in set(items):
        if i[0] in valid and i[3] is not None:
            buy = valid[i[0]][1]
            key = (i[3], buy.year, buy.month)
            lines, sales = sums.get(key, (0, Decimal(0)))
            sums[key] = (lines + 1, sales + i[5])
    want = []
    for seller in {k[0] for k in sums}:
        months = sorted(k[1:] for k in sums if k[0] == seller)
        prev = None
        for ym in months:
            lines, sales = sums[(seller, *ym)]
            p = sums[(seller, *prev)][1] if prev else None
            growth = float(sales) / float(p) - 1.0 if p else None
            want.append((seller, ym[0], ym[1], lines, sales, prev[0] if prev else None,
                         prev[1] if prev else None, p, sales - p if p is not None else None,
                         growth))
            prev = ym
    got = seller_monthly_sales_growth(frames["order_items"], frames["order_headers"],
                                      frames["customers"]).collect()
    assert normalized(got) == normalized(want)
    assert sum(r[3] for r in want if r[0] == "hot") > sum(r[3] for r in want) / 3


def test_repeat_buyers_equal_brute_force(spark, feeds):
    frames, (customers, _, headers, items) = feeds
    valid = _valid(customers, headers)
    person = {c[0]: c[1] for c in customers}
    orders: dict = {}
    for i in set(items):
        if i[0] in valid and i[3] is not None:
            who = person[valid[i[0]][0][1]]
            orders.setdefault((i[3], who), set()).add(i[0])
    want = []
    for seller in {k[0] for k in orders}:
        counts = [len(v) for k, v in orders.items() if k[0] == seller]
        repeat = sum(1 for n in counts if n > 1)
        want.append((seller, len(counts), repeat, sum(counts), repeat / len(counts)))
    got = seller_repeat_buyers(frames["order_items"], frames["order_headers"],
                               frames["customers"]).collect()
    assert normalized(got) == normalized(want)
    assert any(r[2] > 0 for r in want)


def test_delivery_delay_by_state_equals_brute_force(spark, feeds):
    frames, (customers, sellers, headers, items) = feeds
    valid = _valid(customers, headers)
    seller_states: dict = {}
    for s in sellers:
        seller_states.setdefault(s[0], set()).add(s[3])
    account_states: dict = {}
    for c in set(customers):
        account_states.setdefault(c[0], []).append(c[4])
    order_states: dict = {}
    for i in set(items):
        for st in seller_states.get(i[3], ()):
            order_states.setdefault(i[0], set()).add(st)
    acc: dict = {}
    for oid, (h, buy) in valid.items():
        if h[2] != "delivered" or h[6] is None:
            continue
        got_at = dt.datetime.strptime(h[6], FMT)
        est = dt.datetime.strptime(h[7], FMT)
        for s_state in order_states.get(oid, ()):
            for c_state in account_states[h[1]]:
                n, late, delay, took = acc.get((s_state, c_state), (0, 0, 0, 0))
                acc[(s_state, c_state)] = (n + 1, late + (got_at > est),
                                           delay + (got_at - est).total_seconds(),
                                           took + (got_at - buy).total_seconds())
    want = [(s, c, n, late, late / n, delay / n / 86400.0, took / n / 86400.0)
            for (s, c), (n, late, delay, took) in acc.items()]
    got = delivery_delay_by_seller_state(frames["order_items"], frames["sellers"],
                                         frames["order_headers"], frames["customers"]).collect()
    assert normalized(got) == normalized(want)
    assert {r[0] for r in want} >= {"AA", "CC"}
