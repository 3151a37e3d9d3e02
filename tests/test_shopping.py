"""City spellings, category rules, repurchase curves, review terms and the dashboard table on small made-up rows."""

from __future__ import annotations

from itertools import combinations

import pytest

from bazaar.operators import baskets, cities, repurchase, review_terms
from bazaar.plans import dashboard
from bazaar.sources.feeds import read_feeds
from helpers import duckdb_rows, normalized


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_city_spellings_match_duckdb(spark, request, folder):
    path = request.getfixturevalue(folder)
    feeds = read_feeds(spark, path)
    got = cities.city_spellings(feeds["customers"], feeds["sellers"])
    assert normalized(got.collect()) == normalized(duckdb_rows(path, cities.CLEAN_CITY_NAMES_SQL))


def test_rules_equal_counting_all_sets(spark, odd_dir):
    feeds = read_feeds(spark, odd_dir)
    held = [set(r["items"]) for r in baskets.order_baskets(feeds["order_items"], feeds["products"]).collect()]
    counts = {}
    for basket in held:
        for size in range(1, len(basket) + 1):
            for each in combinations(sorted(basket), size):
                counts[each] = counts.get(each, 0) + 1
    want = []
    for each, orders in counts.items():
        if len(each) > 1 and orders * 200 >= len(held):
            for consequent in each:
                rest = tuple(c for c in each if c != consequent)
                confidence = orders / counts[rest]
                want.append((rest, consequent, orders, confidence, confidence / (counts[consequent,] / len(held))))
    got = baskets.category_basket_rules(feeds["order_items"], feeds["products"], one_in=200).collect()
    assert normalized(got) == normalized(want) and want
    assert baskets.category_basket_rules(feeds["order_items"].limit(0), feeds["products"]).count() == 0


def test_waiting_share_of_a_small_cohort(spark):
    """Five persons first buy in January: one returns after 10 days, one after 20, three not by the last purchase."""
    orders = [("a1", "a", "2023-01-01"), ("a2", "a", "2023-01-11 23:00:00"), ("b1", "b", "2023-01-01"), ("b2", "b", "2023-01-21"),
              ("c1", "c", "2023-01-10"), ("d1", "d", "2023-01-10"), ("e1", "e", "2023-01-30"), ("e1", "e", "2023-01-30"),
              ("f1", "f", "2023-02-01 00:00:00")]
    headers = spark.createDataFrame([(o, c, t, t, t) for o, c, t in orders],
                                    "order_id string, customer_id string, order_purchase_timestamp string, "
                                    "order_approved_at string, order_estimated_delivery_date string")
    customers = spark.createDataFrame([(c, c.upper()) for c in "abcdef"], "customer_id string, customer_unique_id string")
    got = [(str(r[0]), *r[1:]) for r in repurchase.repurchase_curve_by_cohort(headers, customers).orderBy("day").collect()]
    assert got == [("2023-01-01", 10, 4, 1, 0.75), ("2023-01-01", 20, 3, 1, pytest.approx(0.5))]


def test_terms_ignore_case_order_and_spacing(spark):
    columns = "review_id string, review_score int, review_comment_title string, review_comment_message string"
    rows = [("1", 1, "Péssimo!", "péssimo atraso 10x"), ("2", 5, None, "BOM; sem atraso"), ("3", 5, "bom", None),
            ("4", None, "bom", None), ("5", 2, "123", "🙂"), ("3", 5, "bom", None)]
    want = {("péssimo", 1, 1, 1.0, 3.0), ("atraso", 2, 1, 0.5, 1.5), ("x", 1, 1, 1.0, 3.0), ("bom", 2, 0, 0.0, 0.0), ("sem", 1, 0, 0.0, 0.0)}
    shuffled = [(i, s, m and m.upper(), t and "  ".join(reversed(t.split()))) for i, s, t, m in rows]
    for each in (rows, shuffled):
        got = review_terms.review_terms_by_score(spark.createDataFrame(each, columns)).collect()
        assert {(r[0], r[1], r[2], r[3], round(r[4], 9)) for r in got} == want
