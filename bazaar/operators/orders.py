"""Building blocks shared by the order analyses.

*Valid orders* are the distinct order-header rows whose account exists in
the customers feed and whose purchase, approval and estimate texts parse
(see :mod:`bazaar.functions.timestamps`).  Every status counts, canceled
included.  Payments, items and persons attach to valid orders by exact-text
``order_id`` / ``customer_id`` equality.

Plan shape: the timestamp filter runs inside the scan's code-generated
stage; ``distinct`` dedups map-side before its shuffle (re-sent rows cost
nothing downstream); the customer check is a left-semi join, which adaptive
execution turns into a broadcast when the customer side is small and splits
when one account holds a large share of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.timestamps import duckdb_timestamp, parse_feed_timestamp


def parsed_orders(order_headers: DataFrame) -> DataFrame:
    """Distinct header rows with their five timestamps parsed (NULL if invalid)."""
    return with_times(order_headers.distinct())


def with_times(headers: DataFrame) -> DataFrame:
    return headers.withColumns({
        "purchase_ts": parse_feed_timestamp("order_purchase_timestamp"),
        "approved_ts": parse_feed_timestamp("order_approved_at"),
        "carrier_ts": parse_feed_timestamp("order_delivered_carrier_date"),
        "delivered_ts": parse_feed_timestamp("order_delivered_customer_date"),
        "estimate_ts": parse_feed_timestamp("order_estimated_delivery_date"),
    })


def valid_orders(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct header rows of known accounts with valid required timestamps.

    Keeps the eight feed columns and adds ``purchase_ts``, ``approved_ts``,
    ``carrier_ts``, ``delivered_ts`` and ``estimate_ts`` (``timestamp_ntz``).
    """
    return dated(parsed_orders(order_headers)).join(known_accounts(customers), "customer_id", "left_semi")


def dated(orders: DataFrame) -> DataFrame:
    """The orders whose required timestamps are valid."""
    return orders.where(F.col("purchase_ts").isNotNull()
                        & F.col("approved_ts").isNotNull()
                        & F.col("estimate_ts").isNotNull())


def valid_purchases(order_headers: DataFrame, customers: DataFrame, *columns: str) -> DataFrame:
    """``order_id``, ``customer_id``, ``purchase_ts`` and the named columns of valid orders, for analyses that need no more.

    Rows of one order are copies, so these columns tell orders apart, and the
    others are neither read nor shuffled, but for the two whose text must parse.
    """
    return _purchases(order_headers, "order_id", *columns).join(known_accounts(customers), "customer_id", "left_semi")


def _purchases(order_headers: DataFrame, *columns: str) -> DataFrame:
    return purchase_rows(order_headers, *columns).distinct()


def purchase_rows(order_headers: DataFrame, *columns: str) -> DataFrame:
    """``customer_id``, ``purchase_ts`` and the named columns of all rows with valid times, copies included."""
    times = order_headers.select(
        *columns, "customer_id", parse_feed_timestamp("order_purchase_timestamp").alias("purchase_ts"),
        parse_feed_timestamp("order_approved_at").alias("approved_ts"),
        parse_feed_timestamp("order_estimated_delivery_date").alias("estimate_ts"))
    return dated(times).select(*columns, "customer_id", "purchase_ts")


def valid_deliveries(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Ids and times of the valid orders that arrived: status ``delivered`` and a valid delivery time.

    Only their rows and these columns are deduplicated, as rows of one order are copies.
    """
    times = order_headers.where(F.col("order_status") == "delivered").select(
        "order_id", "customer_id", parse_feed_timestamp("order_purchase_timestamp").alias("purchase_ts"),
        parse_feed_timestamp("order_approved_at").alias("approved_ts"),
        parse_feed_timestamp("order_delivered_customer_date").alias("delivered_ts"),
        parse_feed_timestamp("order_estimated_delivery_date").alias("estimate_ts"))
    return dated(times).where(F.col("delivered_ts").isNotNull()).distinct() \
        .join(known_accounts(customers), "customer_id", "left_semi")


def known_accounts(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id").where(F.col("customer_id").isNotNull())


def account_months(order_headers: DataFrame, customers: DataFrame, month: Column) -> DataFrame:
    """Distinct (customer_id, month) of valid orders, with ``month`` a column over ``purchase_ts``.

    Orders are reduced to one row per account and month before the join, so
    an account with many orders is as small as any other there.
    """
    return _purchases(order_headers).select("customer_id", month.alias("month")).distinct() \
        .join(known_accounts(customers), "customer_id", "left_semi")


def account_persons(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, customer_unique_id) links; one account may map to several persons."""
    return customers.select("customer_id", "customer_unique_id") \
        .where(F.col("customer_id").isNotNull() & F.col("customer_unique_id").isNotNull()) \
        .distinct()


def person_orders(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Valid orders with the person they belong to (one row per order row and person).

    An account with a person is a known account, so one join does both, and
    adaptive execution can split an account with many orders.
    """
    return dated(parsed_orders(order_headers)).join(account_persons(customers), "customer_id")


def person_purchases(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """As :func:`person_orders`, with the columns of :func:`valid_purchases` only."""
    return _purchases(order_headers, "order_id").join(account_persons(customers), "customer_id")


def payment_lines(order_payments: DataFrame, *columns: str) -> DataFrame:
    """Each payment once, with its value and the named columns; rows of one payment are copies."""
    return order_payments.select("order_id", "payment_sequential", "payment_value", *columns).distinct()


def item_lines(order_items: DataFrame, *columns: str) -> DataFrame:
    """Each order line once, with the named columns; rows of one line are copies."""
    return order_items.select("order_id", "order_item_id", *columns).distinct()


def distinct_reviews(order_reviews: DataFrame) -> DataFrame:
    """Distinct review rows without their texts, which a digest of each stands for."""
    return order_reviews.select(
        "review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp",
        F.xxhash64("review_comment_title").alias("_title"),
        F.xxhash64("review_comment_message").alias("_message")).distinct().drop("_title", "_message")


def counted_payments(order_payments: DataFrame, orders: DataFrame, *columns: str) -> DataFrame:
    """Each payment's value and the named columns, once per valid order row with its order_id."""
    return payment_lines(order_payments, *columns).join(orders, "order_id", "inner")


# DuckDB text of the same valid-orders rule, for the independent SQL that sits
# beside each query.
VALID_ORDERS_SQL = f"""
valid_orders AS (
    SELECT DISTINCT o.*,
        {duckdb_timestamp('o.order_purchase_timestamp')} AS purchase_ts,
        {duckdb_timestamp('o.order_approved_at')} AS approved_ts,
        {duckdb_timestamp('o.order_delivered_carrier_date')} AS carrier_ts,
        {duckdb_timestamp('o.order_delivered_customer_date')} AS delivered_ts,
        {duckdb_timestamp('o.order_estimated_delivery_date')} AS estimate_ts
    FROM (SELECT DISTINCT * FROM order_headers) o
    WHERE {duckdb_timestamp('o.order_purchase_timestamp')} IS NOT NULL
      AND {duckdb_timestamp('o.order_approved_at')} IS NOT NULL
      AND {duckdb_timestamp('o.order_estimated_delivery_date')} IS NOT NULL
      AND o.customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
)"""

PERSON_ORDERS_SQL = VALID_ORDERS_SQL + """,
account_persons AS (
    SELECT DISTINCT customer_id, customer_unique_id FROM customers
    WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
),
person_orders AS (
    SELECT v.*, p.customer_unique_id
    FROM valid_orders v JOIN account_persons p ON p.customer_id = v.customer_id
)"""
