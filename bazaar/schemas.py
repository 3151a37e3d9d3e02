"""Declared shapes of the eight marketplace feeds and the warehouse tables.

Nothing here is inferred from data: the feed schemas, text widths, required
columns and natural keys are the load's contract with its sources.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
MONEY = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The eight feeds, columns in file order.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "customers": _struct(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "sellers": _struct(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S)),
    "products": _struct(
        ("product_id", S), ("product_category_name", S), ("product_name_length", I),
        ("product_description_length", I), ("product_photos_qty", I), ("product_weight_g", I),
        ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I)),
    "category_translation": _struct(
        ("product_category_name", S), ("product_category_name_english", S)),
    "order_headers": _struct(
        ("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_timestamp", S),
        ("order_approved_at", S), ("order_delivered_carrier_date", S),
        ("order_delivered_customer_date", S), ("order_estimated_delivery_date", S)),
    "order_items": _struct(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", MONEY), ("freight_value", MONEY)),
    "order_payments": _struct(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", MONEY)),
    "order_reviews": _struct(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S),
        ("review_answer_timestamp", S)),
}

FEEDS: tuple[str, ...] = tuple(FEED_SCHEMAS)

# Timestamp texts per feed ('yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd').
TIMESTAMP_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_headers": ("order_purchase_timestamp", "order_approved_at",
                      "order_delivered_carrier_date", "order_delivered_customer_date",
                      "order_estimated_delivery_date"),
    "order_items": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}

# Columns a feed must fill; null or empty text is a violation.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id", "customer_unique_id"),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "category_translation": ("product_category_name", "product_category_name_english"),
    "order_headers": ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                      "order_approved_at", "order_estimated_delivery_date"),
    "order_items": ("order_id", "order_item_id", "product_id", "seller_id",
                    "shipping_limit_date", "price", "freight_value"),
    "order_payments": ("order_id", "payment_sequential", "payment_type",
                       "payment_installments", "payment_value"),
    "order_reviews": ("review_id", "order_id", "review_score", "review_creation_date",
                      "review_answer_timestamp"),
}

# Declared widths of bounded text columns, in characters.
ID_WIDTH = 32
TIMESTAMP_WIDTH = 50
TEXT_WIDTHS: dict[str, dict[str, int]] = {
    "customers": {"customer_id": 32, "customer_unique_id": 32, "customer_zip_code_prefix": 10,
                  "customer_city": 100, "customer_state": 10},
    "sellers": {"seller_id": 32, "seller_zip_code_prefix": 10, "seller_city": 100,
                "seller_state": 10},
    "products": {"product_id": 32, "product_category_name": 100},
    "category_translation": {"product_category_name": 100, "product_category_name_english": 100},
    "order_headers": {"order_id": 32, "customer_id": 32, "order_status": 20,
                      "order_purchase_timestamp": 50, "order_approved_at": 50,
                      "order_delivered_carrier_date": 50, "order_delivered_customer_date": 50,
                      "order_estimated_delivery_date": 50},
    "order_items": {"order_id": 32, "product_id": 32, "seller_id": 32, "shipping_limit_date": 50},
    "order_payments": {"order_id": 32, "payment_type": 50},
    "order_reviews": {"review_id": 32, "order_id": 32, "review_comment_title": 200,
                      "review_creation_date": 50, "review_answer_timestamp": 50},
}

# Natural keys of the feeds.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "category_translation": ("product_category_name",),
    "order_headers": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
}

# Feed-to-feed references: (child feed, child column, parent feed, parent column).
FEED_REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
)

# The warehouse: table -> (schema, primary key columns).
L = T.LongType()
D = T.DateType()
WAREHOUSE_TABLES: dict[str, tuple[T.StructType, tuple[str, ...]]] = {
    "dim_date": (_struct(("date_key", I), ("full_date", D), ("year", I), ("quarter", I),
                         ("month", I), ("day_of_month", I), ("day_of_week", I)), ("date_key",)),
    "dim_customer": (_struct(("customer_key", L), ("customer_id", S), ("customer_unique_id", S),
                             ("zip_code_prefix", S), ("city", S), ("state", S)), ("customer_key",)),
    "dim_seller": (_struct(("seller_key", L), ("seller_id", S), ("zip_code_prefix", S),
                           ("city", S), ("state", S)), ("seller_key",)),
    "dim_category": (_struct(("category_key", L), ("category_name", S),
                             ("category_name_en", S)), ("category_key",)),
    "dim_product": (_struct(("product_key", L), ("product_id", S), ("category_key", L),
                            ("name_length", I), ("description_length", I), ("photos_qty", I),
                            ("weight_g", I), ("length_cm", I), ("height_cm", I),
                            ("width_cm", I)), ("product_key",)),
    "dim_payment_type": (_struct(("payment_type_key", L), ("payment_type", S)),
                         ("payment_type_key",)),
    "dim_review_score": (_struct(("review_score_key", L), ("review_score", I)),
                         ("review_score_key",)),
    "fact_orders": (_struct(("order_id", S), ("customer_key", L), ("order_status", S),
                            ("order_date_key", I), ("approved_date_key", I),
                            ("delivered_carrier_date_key", I), ("delivered_customer_date_key", I),
                            ("estimated_delivery_date_key", I)), ("order_id",)),
    "fact_order_items": (_struct(("order_id", S), ("order_item_id", I), ("product_key", L),
                                 ("seller_key", L), ("shipping_date_key", I), ("price", MONEY),
                                 ("freight_value", MONEY)), ("order_id", "order_item_id")),
    "fact_payments": (_struct(("order_id", S), ("payment_seq", I), ("payment_type_key", L),
                              ("payment_installments", I), ("payment_value", MONEY)),
                      ("order_id", "payment_seq")),
    "fact_reviews": (_struct(("review_id", S), ("order_id", S), ("review_score_key", L),
                             ("creation_date_key", I), ("answer_date_key", I)), ("review_id",)),
}

# The fifteen declared foreign keys of the warehouse:
# (child table, child column, parent table, parent column).
WAREHOUSE_REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("dim_product", "category_key", "dim_category", "category_key"),
    ("fact_orders", "customer_key", "dim_customer", "customer_key"),
    ("fact_orders", "order_date_key", "dim_date", "date_key"),
    ("fact_orders", "approved_date_key", "dim_date", "date_key"),
    ("fact_orders", "delivered_carrier_date_key", "dim_date", "date_key"),
    ("fact_orders", "delivered_customer_date_key", "dim_date", "date_key"),
    ("fact_orders", "estimated_delivery_date_key", "dim_date", "date_key"),
    ("fact_order_items", "product_key", "dim_product", "product_key"),
    ("fact_order_items", "seller_key", "dim_seller", "seller_key"),
    ("fact_order_items", "shipping_date_key", "dim_date", "date_key"),
    ("fact_payments", "payment_type_key", "dim_payment_type", "payment_type_key"),
    ("fact_reviews", "order_id", "fact_orders", "order_id"),
    ("fact_reviews", "review_score_key", "dim_review_score", "review_score_key"),
    ("fact_reviews", "creation_date_key", "dim_date", "date_key"),
    ("fact_reviews", "answer_date_key", "dim_date", "date_key"),
)
