"""Approximate summaries that stay cheap at very large scale.

* Distinct customers per month use HyperLogLog++ sketches
  (``approx_count_distinct``): each task builds a fixed-size sketch, sketches
  merge in the final aggregation, and re-sent rows cannot change a sketch.
* Order-value quantiles use Spark's mergeable quantile summaries
  (``percentile_approx``) with a rank error far below 1%.
* Heavy-hitter sellers need exact counts only for the sellers that matter;
  counting lines per seller is a grouped count whose map-side partial
  aggregation already reduces each task's input to one row per seller, so
  the reported counts are exact and every threshold is met exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.orders import counted_payments, item_lines, valid_purchases

# Relative standard deviation of the HyperLogLog++ sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error is about 1 / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_by_month(order_headers: DataFrame,
                                       customers: DataFrame) -> DataFrame:
    """Estimated distinct ordering accounts per purchase month."""
    return valid_purchases(order_headers, customers) \
        .groupBy(F.year("purchase_ts").alias("year"), F.month("purchase_ts").alias("month")) \
        .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("approx_customers"))


def approx_order_value_quantiles(order_payments: DataFrame, order_headers: DataFrame,
                                 customers: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of paid order value per purchase month."""
    orders = valid_purchases(order_headers, customers).select("order_id", "purchase_ts")
    values = counted_payments(order_payments, orders) \
        .groupBy("order_id", F.year("purchase_ts").alias("year"),
                 F.month("purchase_ts").alias("month")) \
        .agg(F.sum("payment_value").alias("order_value"))
    q = F.percentile_approx("order_value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return values.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "year", "month", "orders",
        F.col("_q")[0].cast("decimal(28,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(28,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(28,2)").alias("p99"))


def approx_top_sellers(order_items: DataFrame, phi: float = 0.01) -> DataFrame:
    """Sellers holding at least ``phi`` of all distinct item lines, with their line counts."""
    per_seller = item_lines(order_items, "seller_id").groupBy("seller_id") \
        .agg(F.count(F.lit(1)).alias("est_lines"))
    # The total is one number, taken from the per-seller counts.
    total = per_seller.agg(F.sum("est_lines")).first()[0] or 0
    return per_seller.where(F.col("est_lines") >= F.lit(phi * total))
