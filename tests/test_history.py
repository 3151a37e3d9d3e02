"""Type 2 history: snapshot folding and point-in-time attribute joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bazaar.operators import history
from bazaar.plans import analyses
from bazaar.schemas import FEED_SCHEMAS

CUSTOMERS = FEED_SCHEMAS["customers"]

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 6, 1)


def _hist(spark, rows):
    return spark.createDataFrame(
        rows, "k string, city string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
              "is_current boolean")


def test_apply_snapshot_closes_changes_and_opens_new_keys(spark):
    h = _hist(spark, [("a", "Sofia", T0, None, True), ("b", None, T0, None, True),
                      ("c", "Ruse", T0, None, True)])
    snap = spark.createDataFrame([("a", "Varna"), ("b", None), ("d", "Shumen")],
                                 "k string, city string")
    out = history.apply_snapshot(h, snap, ["k"], ["city"], F.lit(T1).cast("timestamp_ntz"))
    got = sorted((r["k"], r["city"], r["valid_from"], r["valid_to"], r["is_current"])
                 for r in out.collect())
    assert got == sorted([
        ("a", "Sofia", T0, T1, False), ("a", "Varna", T1, None, True),
        ("b", None, T0, None, True), ("c", "Ruse", T0, None, True),
        ("d", "Shumen", T1, None, True)])


def test_attributes_at_fact_time(spark):
    h = _hist(spark, [("a", "Sofia", None, T1, False), ("a", "Varna", T1, None, True)])
    facts = spark.createDataFrame(
        [("o1", "a", dt.datetime(2024, 3, 1)), ("o2", "a", dt.datetime(2024, 7, 1)),
         ("o3", "zz", dt.datetime(2024, 7, 1))], "order_id string, k string, ts timestamp_ntz")
    got = {r["order_id"]: r["city_at_time"] for r in
           history.attributes_at(facts, h, ["k"], "ts", ["city"]).collect()}
    assert got == {"o1": "Sofia", "o2": "Varna", "o3": None}


def test_history_from_feeds_has_one_current_version_per_key(spark, odd_dir):
    h = analyses.scd2_customer_dimension(spark, odd_dir)
    per_key = h.groupBy("entity", "entity_key").agg(
        F.count_if("is_current").alias("current"), F.count(F.lit(1)).alias("versions"))
    assert per_key.where(F.col("current") != 1).count() == 0
    assert per_key.where(F.col("versions") > 1).count() > 0


def test_orders_take_the_address_of_their_time(spark):
    """Made-up account that moved once, after its first order; another has no dated record."""
    customers = spark.createDataFrame([("a", "p", "2", "Varna", "V"), ("b", "q", "3", "Ruse", None)], CUSTOMERS)
    changes = spark.createDataFrame([("a", "1", "Sofia", "S", "2023-01-10 00:00:00"), ("a", "2", "Varna", "V", "2023-06-01 12:00:00")],
                                    "customer_id string, customer_zip_code_prefix string, customer_city string, "
                                    "customer_state string, changed_at string")
    sellers = customers.limit(0).selectExpr("customer_id AS seller_id", "customer_zip_code_prefix AS seller_zip_code_prefix",
                                            "customer_city AS seller_city", "customer_state AS seller_state")
    no_changes = sellers.withColumn("changed_at", F.lit(""))
    times = {"before": ("a", "2023-01-01"), "between": ("a", "2023-06-01 11:59:59"), "after": ("a", "2023-06-01 12:00:00"),
             "undated": ("b", "2023-05-05")}
    headers = spark.createDataFrame([(o, c, "delivered", t, t, None, None, t) for o, (c, t) in times.items()],
                                    FEED_SCHEMAS["order_headers"])
    versions = history.customer_seller_history(customers, sellers, changes, no_changes)
    got = history.orders_with_customer_history(headers, customers, versions).collect()
    assert {r["order_id"]: r["city_at_time"] for r in got} == {
        "before": "Sofia", "between": "Sofia", "after": "Varna", "undated": "Ruse"} and len(got) == 4
