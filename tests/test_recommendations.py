"""Recommendations: held-out purchases of made-up persons with tastes, and rules on the samples."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from bazaar.operators import recommendations
from bazaar.operators.orders import item_lines, person_purchases
from bazaar.sources.feeds import read_feeds


def test_beats_best_sellers_on_held_out_purchases(spark):
    """Made-up persons buy within one of eight groups of products; their last order is held out."""
    rng = random.Random(8)
    headers, items, accounts, held_out = [], [], [], {}
    for person in range(240):
        group = person % 8
        accounts.append((f"c{person}", f"u{person}"))
        shelf = [f"p{group}-{i}" for i in range(10)]
        chosen = rng.sample(shelf, 7)
        for order in range(4):
            order_id = f"o{person}-{order}"
            if order == 3:
                held_out[f"u{person}"] = chosen[6]
                continue
            when = f"2023-0{order + 1}-01 10:00:00"
            headers.append((order_id, f"c{person}", when, when, when))
            items += [(order_id, line + 1, product) for line, product in enumerate(chosen[2 * order:2 * order + 2])]
    headers = spark.createDataFrame(headers, "order_id string, customer_id string, order_purchase_timestamp string, "
                                             "order_approved_at string, order_estimated_delivery_date string")
    items = spark.createDataFrame(items, "order_id string, order_item_id int, product_id string")
    accounts = spark.createDataFrame(accounts, "customer_id string, customer_unique_id string")
    products = items.select("product_id", F.lit("any").alias("product_category_name")).distinct()
    got = recommendations.recommend_products(items, headers, accounts, products).collect()
    hits = sum(row["product_id"] == held_out[row["customer_unique_id"]] for row in got)
    best = [row["product_id"] for row in items.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").take(5)]
    # Four products of a person's ten are new to it, so five good guesses nearly always have the right one.
    assert hits > 0.8 * 240 > 3 * sum(product in best for product in held_out.values())


def test_lists_are_full_ranked_and_new_to_the_person(spark, odd_dir):
    feeds = read_feeds(spark, odd_dir)
    got = recommendations.recommend_products(
        feeds["order_items"], feeds["order_headers"], feeds["customers"], feeds["products"])
    # Purchases are prepared once and stored, not again in each step that uses them.
    assert not [file for file in got.inputFiles() if "/order_headers" in file or "/order_items" in file]
    rows = got.collect()
    bought = {tuple(row) for row in person_purchases(feeds["order_headers"], feeds["customers"]).join(
        item_lines(feeds["order_items"], "product_id"), "order_id").select("customer_unique_id", "product_id").collect()}
    known = {row[0] for row in feeds["products"].select("product_id").collect()}
    lists = {}
    for row in sorted(rows, key=lambda r: r["position"]):
        assert (row["customer_unique_id"], row["product_id"]) not in bought
        lists.setdefault(row["customer_unique_id"], []).append((-row["score"], row["product_id"]))
    assert set(lists) == {person for person, product in bought if product in known}
    assert all(len(each) == 5 == len({product for _, product in each}) and each == sorted(each) for each in lists.values())
    none = feeds["order_items"].limit(0)
    assert recommendations.recommend_products(none, feeds["order_headers"], feeds["customers"], feeds["products"]).count() == 0
