"""Figures folded from batches equal the full analyses of the same orders."""

from __future__ import annotations

from pyspark.sql import functions as F

from bazaar.operators import customers, revenue, sales
from bazaar.plans.sales_figures import fold_order_batch
from bazaar.session import unique_suffix
from bazaar.sources.feeds import read_feeds

ORDER_FEEDS = ("order_headers", "order_items", "order_payments")


def recomputed(feeds):
    headers, accounts = feeds["order_headers"], feeds["customers"]
    want = {("monthly_revenue", f"{r[0]:04d}-{r[1]:02d}"): r[2]
            for r in revenue.monthly_revenue(feeds["order_payments"], headers, accounts).collect()}
    want |= {("category_sales", r[0]): r[1] for r in sales.category_sales(
        feeds["order_items"], feeds["products"], feeds["category_translation"]).collect()}
    return want | {("retention_rate", "all"): customers.retention_rate(headers, accounts).first()[0]}


def saved(figures):
    rows = figures.collect()
    assert all((r["amount"] is None) != (r["rate"] is None) for r in rows)
    return {(r["figure"], r["label"]): r["amount"] if r["rate"] is None else r["rate"] for r in rows}


def test_any_split_gives_the_full_figures(spark, odd_dir):
    feeds = dict(read_feeds(spark, odd_dir))
    store = f"test_figures_{unique_suffix().replace('-', '_')}"

    def batch(rule, **changed):
        return feeds | {feed: (changed.get(feed, feeds[feed])).where(rule) for feed in ORDER_FEEDS}

    part = F.pmod(F.xxhash64("order_id"), F.lit(10))
    # Made-up first delivery: other amounts and an earlier month than the orders have in the end.
    early = batch(part < 4, order_payments=feeds["order_payments"].withColumn("payment_value", F.lit(7).cast("decimal(18,2)")),
                  order_headers=feeds["order_headers"].withColumn("order_purchase_timestamp", F.lit("2001-02-03 04:05:06")))
    first = saved(fold_order_batch(spark, early, store, buckets=4))
    assert first == recomputed(early) and ("monthly_revenue", "2001-02") in first
    fold_order_batch(spark, batch(part >= 3), store)
    for _ in range(2):
        last = saved(fold_order_batch(spark, batch(part < 5), store))
        assert last == recomputed(feeds)
