"""Jobs that write: CSV round trip, checked and quarantined loads, upsert, sampling, generators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bazaar.operators import identity
from bazaar.plans import buckets, order_merge
from bazaar.plans.buckets import BucketStore
from bazaar.schemas import FEED_SCHEMAS
from bazaar.sources.feeds import read_feeds


def _text_multiset(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_merge_upsert_semantics(spark):
    cols = FEED_SCHEMAS["order_headers"].fieldNames()

    def rows(*values):
        return spark.createDataFrame([v + (None,) * (len(cols) - len(v)) for v in values],
                                     FEED_SCHEMAS["order_headers"])

    def state(table):
        return sorted((r["order_id"], r["order_status"]) for r in table.collect())

    db = "test_merge"
    order_merge.merge_order_batch(spark, rows(("a", "c1", "shipped"), ("b", "c2", "shipped")), db)
    batch = rows(("a", "c1", "delivered"), ("a", "c1", "delivered"), ("c", "c3", "new"),
                 ("b", "c2", "x"), ("b", "c2", "y"))
    _, rejects = order_merge.split_order_batch(batch)
    assert sorted(r["order_status"] for r in rejects.collect()) == ["x", "y"]
    for _ in range(2):
        merged = order_merge.merge_order_batch(spark, batch, db)
        assert state(merged) == [("a", "delivered"), ("b", "shipped"), ("c", "new")]


def test_merge_rewrites_only_touched_buckets_and_survives_a_stop(spark, small_dir, monkeypatch):
    db = "test_merge_buckets"
    headers = read_feeds(spark, small_dir)["order_headers"]
    whole = order_merge.merge_order_batch(spark, headers, db)
    ids = [r["order_id"] for r in whole.select("order_id").orderBy("order_id").collect()]
    once = headers.distinct().groupBy("order_id").count().where("count = 1")
    assert len(set(ids)) == len(ids) == once.count()
    before = BucketStore(spark, db, order_merge.ORDERS).listed
    changed = whole.where(F.col("order_id") == ids[0]).withColumn("order_status", F.lit("returned"))

    def stop(*_):
        raise RuntimeError("stopped before publishing")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(buckets, "publish_folder", stop)
        order_merge.merge_order_batch(spark, changed, db)
    assert BucketStore(spark, db, order_merge.ORDERS).listed == before
    after = order_merge.merge_order_batch(spark, changed, db)
    now = BucketStore(spark, db, order_merge.ORDERS).listed
    assert sum(now[each] != before[each] for each in before) == 1
    assert after.count() == len(ids) and after.where("order_status = 'returned'").count() == 1


def test_identity_components_brute_force(spark):
    # Made-up account/person links: a chain a-b-c, a pair d-e, a loner f, repeats.
    links = [("x1", "a"), ("x1", "b"), ("x2", "b"), ("x2", "c"), ("x3", "d"), ("x3", "e"),
             ("x4", "f"), ("x1", "a"), ("x5", "c")]
    df = spark.createDataFrame([(c, u, None, None, None) for c, u in links],
                               FEED_SCHEMAS["customers"])
    got = {r["customer_unique_id"]: (r["component_id"], r["component_size"])
           for r in identity.identity_components(df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2),
                   "f": ("f", 1)}


def test_small_feeds_still_give_the_least_sizes(spark, small_dir):
    from bazaar.plans import synthetic

    given = read_feeds(spark, small_dir)["customers"].select("customer_id").distinct().count()
    assert synthetic.gen_customers(spark, small_dir).count() == max(200, given)
    assert synthetic.gen_sellers(spark, small_dir).count() == 50
    assert synthetic.gen_products(spark, small_dir).count() == 100
    assert synthetic.gen_orders(spark, small_dir).count() == max(1000, 5 * given)
