"""A delivery date learned from past deliveries, to give customers instead of the fixed estimate.

Approval starts the clock: the model learns the days from approval to
delivery, and the time that approval took is known by then and simply added.
A random forest estimates how an order's days are distributed over ranges that
hold equally many past deliveries each; the median of that distribution is the
guess with the least expected absolute error, and a few very late parcels
don't move it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.timestamps import parse_feed_timestamp
from bazaar.operators.models import MODEL_SEED, _assembled
from bazaar.operators.orders import item_lines, payment_lines, valid_deliveries
from bazaar.session import checkpoint_dir

LEARN_BEFORE = "2024-07-01 00:00:00"
RANGES = 20

FEATURES = ["promised_days", "approval_days", "weekday", "lines", "sellers", "price", "freight", "weight", "volume",
            "within_state", "installments", "buyer_state_days", "seller_state_days"]


def _days(start: str, end: str) -> Column:
    return F.timestamp_diff("SECOND", F.col(start), F.col(end)).cast("double") / 86400.0


def delivered_orders(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Valid orders that arrived: their times, and the days to approval, delivery and the promised date."""
    return valid_deliveries(order_headers, customers).select(
        "order_id", "customer_id", "purchase_ts", "delivered_ts",
        F.dayofweek("approved_ts").cast("double").alias("weekday"),
        _days("purchase_ts", "delivered_ts").alias("actual_days"),
        _days("purchase_ts", "estimate_ts").alias("promised_days"),
        _days("purchase_ts", "approved_ts").alias("approval_days"))


def parcels(order_items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per order: size, weight and price of what it holds, and the state it comes from.

    With several sellers the state is the first in code-point order.
    """
    sizes = products.groupBy("product_id").agg(
        F.max("product_weight_g").cast("double").alias("weight"),
        F.max(F.col("product_length_cm").cast("double") * F.col("product_height_cm") * F.col("product_width_cm"))
        .alias("volume"))
    places = sellers.groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    return item_lines(order_items, "product_id", "seller_id", "price", "freight_value") \
        .join(sizes, "product_id", "left").join(places, "seller_id", "left").groupBy("order_id").agg(
            F.count(F.lit(1)).cast("double").alias("lines"),
            F.count_distinct("seller_id").cast("double").alias("sellers"),
            F.sum("price").cast("double").alias("price"), F.sum("freight_value").cast("double").alias("freight"),
            F.sum("weight").alias("weight"), F.sum("volume").alias("volume"), F.min("seller_state").alias("seller_state"))


def _state_days(past: DataFrame, side: str) -> DataFrame:
    """Median days from approval to delivery per state of the buyers or sellers."""
    return past.where(F.col(f"{side}_state").isNotNull()).groupBy(f"{side}_state").agg(
        F.percentile_approx("wait", 0.5, 1000).alias(f"{side}_state_days"))


def _median_wait(probability: Column, edges: list[float]) -> Column:
    """The median of a distribution over the ranges between ``edges``, evenly spread inside each range."""
    widths = [(low, high - low) for low, high in zip(edges, edges[1:])]
    ranges = F.arrays_zip(vector_to_array(probability).alias("p"), F.array(*[F.lit(low) for low, _ in widths]).alias("low"),
                          F.array(*[F.lit(width) for _, width in widths]).alias("width"))
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(None).cast("double").alias("median"))

    def step(found: Column, part: Column) -> Column:
        total = found["sum"] + part["p"]
        inside = part["low"] + part["width"] * (0.5 - found["sum"]) / part["p"]
        return F.struct(total.alias("sum"), F.coalesce(found["median"], F.when(total >= 0.5, inside)).alias("median"))

    return F.aggregate(ranges, start, step)["median"]


def delivery_time_model(order_headers: DataFrame, customers: DataFrame, order_items: DataFrame, order_payments: DataFrame,
                        products: DataFrame, sellers: DataFrame, learn_before: str = LEARN_BEFORE) -> DataFrame:
    """Actual, promised and predicted days to delivery of each order purchased from ``learn_before`` on.

    Learns from orders delivered before then, and predicts from what is known at
    the approval.  With no such order to learn from, the promised days are the
    prediction.
    """
    cut = parse_feed_timestamp(F.lit(learn_before))
    homes = customers.groupBy("customer_id").agg(F.min("customer_state").alias("buyer_state"))
    paid = payment_lines(order_payments, "payment_installments").groupBy("order_id").agg(
        F.max("payment_installments").cast("double").alias("installments"))
    orders = delivered_orders(order_headers, customers).where((F.col("delivered_ts") < cut) | (F.col("purchase_ts") >= cut))
    checkpoint_dir(order_headers.sparkSession)
    # Stored once: the ranges, the medians, the forest and the predictions all read it.
    examples = orders.join(homes, "customer_id", "left").join(parcels(order_items, products, sellers), "order_id", "left") \
        .join(paid, "order_id", "left").withColumns({
            "wait": F.col("actual_days") - F.col("approval_days"),
            "within_state": (F.col("buyer_state") == F.col("seller_state")).cast("double"),
            "later": F.col("purchase_ts") >= cut}).checkpoint()
    past = examples.where(~F.col("later"))
    edges = past.agg(F.percentile_approx("wait", [i / RANGES for i in range(RANGES + 1)], 10000)).first()[0]
    result = ["order_id", "actual_days", "promised_days"]
    if edges is None:
        return examples.where("later").select(*result, F.col("promised_days").alias("predicted_days"))
    edges = sorted(set(edges))
    if len(edges) < 3:
        return examples.where("later").select(*result, (F.col("approval_days") + edges[0]).alias("predicted_days"))
    inner = F.array(*[F.lit(edge) for edge in edges[1:-1]])
    described = _assembled(
        examples.join(F.broadcast(_state_days(past, "buyer")), "buyer_state", "left")
        .join(F.broadcast(_state_days(past, "seller")), "seller_state", "left")
        .withColumn("label", F.size(F.filter(inner, lambda edge: edge < F.col("wait"))).cast("double")), FEATURES)
    forest = RandomForestClassifier(numTrees=60, maxDepth=5, minInstancesPerNode=50, seed=MODEL_SEED)
    model = forest.fit(described.where(~F.col("later")))
    return model.transform(described.where("later")).select(
        *result, (F.col("approval_days") + _median_wait(F.col("probability"), edges)).alias("predicted_days"))
