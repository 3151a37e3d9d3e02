"""The warehouse as one wide table of order lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_of(key: str) -> Column:
    """The date behind a ``yyyyMMdd`` key."""
    return F.make_date((F.col(key) / 10000).cast("int"), (F.col(key) / 100).cast("int") % 100, F.col(key) % 100)


def dashboard_lines(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per order line with its order, customer, seller, product and mean review score.

    Reviews are averaged per order before the join, and payments are left out,
    so a line never repeats.  ``order_year`` and ``order_month`` are the
    columns to divide the table by.
    """
    customers = tables["dim_customer"].select("customer_key", "customer_unique_id", F.col("state").alias("customer_state"))
    orders = tables["fact_orders"].join(customers, "customer_key", "left").select(
        "order_id", "order_status", day_of("order_date_key").alias("order_date"),
        day_of("delivered_customer_date_key").alias("delivered_date"),
        day_of("estimated_delivery_date_key").alias("estimated_date"), "customer_unique_id", "customer_state")
    sellers = tables["dim_seller"].select("seller_key", "seller_id", F.col("state").alias("seller_state"))
    products = tables["dim_product"].select("product_key", "product_id", "category_key").join(
        tables["dim_category"].select("category_key", "category_name_en"), "category_key", "left")
    scores = tables["fact_reviews"].join(tables["dim_review_score"], "review_score_key").groupBy("order_id").agg(
        F.avg("review_score").alias("review_score"))
    # Orders come last, as their columns are the widest to shuffle.
    return tables["fact_order_items"].drop("shipping_date_key") \
        .join(products, "product_key", "left").drop("product_key", "category_key") \
        .join(sellers, "seller_key", "left").drop("seller_key") \
        .join(orders, "order_id", "left").join(scores, "order_id", "left").select(
        "order_id", "order_item_id", "order_status", "order_date", "delivered_date", "estimated_date",
        "customer_unique_id", "customer_state", "seller_id", "seller_state", "product_id", "category_name_en",
        "price", "freight_value", "review_score",
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
