"""The seven warehouse dimensions.

Each dimension is a distinct projection of one feed with a dense surrogate
key 1..N in a fixed order (ascending, nulls first, exact code-point text
order), so the same feeds always give the same keys however they are split.
Keys come from :func:`bazaar.functions.keys.assign_dense_keys`, which never
sorts a whole dimension in one task.

Deduplication is by whole row, never by natural key: an account with two
differing rows gets two keys, and the primary-key checks report it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.keys import assign_dense_keys
from bazaar.functions.timestamps import day_key, duckdb_timestamp, parse_feed_timestamp
from bazaar.schemas import TIMESTAMP_COLUMNS

CUSTOMER_COLUMNS = ("customer_id", "customer_unique_id", "zip_code_prefix", "city", "state")
SELLER_COLUMNS = ("seller_id", "zip_code_prefix", "city", "state")
PRODUCT_MEASURES = ("name_length", "description_length", "photos_qty", "weight_g",
                    "length_cm", "height_cm", "width_cm")


def _keyed(df: DataFrame, order_by: tuple[str, ...], key: str) -> DataFrame:
    return assign_dense_keys(df, list(order_by), key).select(key, *order_by)


def dim_customer(customers: DataFrame) -> DataFrame:
    """Distinct customer rows with ``customer_key``; the ``customer_`` prefix is dropped."""
    rows = customers.select(
        "customer_id", "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state")).distinct()
    return _keyed(rows, CUSTOMER_COLUMNS, "customer_key")


DIM_CUSTOMER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_unique_id NULLS FIRST,
            zip_code_prefix NULLS FIRST, city NULLS FIRST, state NULLS FIRST) AS BIGINT)
           AS customer_key,
       customer_id, customer_unique_id, zip_code_prefix, city, state
FROM (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code_prefix,
             customer_city AS city, customer_state AS state FROM customers)
"""


def dim_seller(sellers: DataFrame) -> DataFrame:
    """Distinct seller rows with ``seller_key``; the ``seller_`` prefix is dropped."""
    rows = sellers.select(
        "seller_id",
        F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
        F.col("seller_city").alias("city"),
        F.col("seller_state").alias("state")).distinct()
    return _keyed(rows, SELLER_COLUMNS, "seller_key")


DIM_SELLER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY seller_id NULLS FIRST, zip_code_prefix NULLS FIRST,
            city NULLS FIRST, state NULLS FIRST) AS BIGINT) AS seller_key,
       seller_id, zip_code_prefix, city, state
FROM (SELECT DISTINCT seller_id, seller_zip_code_prefix AS zip_code_prefix,
             seller_city AS city, seller_state AS state FROM sellers)
"""


def dim_category(category_translation: DataFrame) -> DataFrame:
    """Distinct (source name, English name) pairs of the translation feed."""
    rows = category_translation.select(
        F.col("product_category_name").alias("category_name"),
        F.col("product_category_name_english").alias("category_name_en")).distinct()
    return _keyed(rows, ("category_name", "category_name_en"), "category_key")


DIM_CATEGORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY category_name NULLS FIRST,
            category_name_en NULLS FIRST) AS BIGINT) AS category_key,
       category_name, category_name_en
FROM (SELECT DISTINCT product_category_name AS category_name,
             product_category_name_english AS category_name_en FROM category_translation)
"""


def dim_payment_type(order_payments: DataFrame) -> DataFrame:
    """Payment methods that occur in the payments feed."""
    rows = order_payments.select("payment_type").where(F.col("payment_type").isNotNull()).distinct()
    return _keyed(rows, ("payment_type",), "payment_type_key")


DIM_PAYMENT_TYPE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY payment_type) AS BIGINT) AS payment_type_key, payment_type
FROM (SELECT DISTINCT payment_type FROM order_payments WHERE payment_type IS NOT NULL)
"""


def dim_review_score(order_reviews: DataFrame) -> DataFrame:
    """Review scores that occur; no range check, and the key is not the score."""
    rows = order_reviews.select("review_score").where(F.col("review_score").isNotNull()).distinct()
    return _keyed(rows, ("review_score",), "review_score_key")


DIM_REVIEW_SCORE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY review_score) AS BIGINT) AS review_score_key, review_score
FROM (SELECT DISTINCT review_score FROM order_reviews WHERE review_score IS NOT NULL)
"""


def dim_date(order_headers: DataFrame, order_items: DataFrame,
             order_reviews: DataFrame) -> DataFrame:
    """The sparse calendar: every day named by a valid order, item or review timestamp.

    Each feed is scanned once; its timestamp columns are exploded into one
    column of days, and the days of all feeds are deduplicated together.
    """
    feeds = {"order_headers": order_headers, "order_items": order_items,
             "order_reviews": order_reviews}
    days = None
    for name, df in feeds.items():
        cols = TIMESTAMP_COLUMNS[name]
        part = df.select(F.explode(F.array(
            *[F.to_date(parse_feed_timestamp(c)) for c in cols])).alias("full_date"))
        days = part if days is None else days.unionByName(part)
    days = days.where(F.col("full_date").isNotNull()).distinct()
    return days.select(
        day_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day_of_month"),
        F.dayofweek("full_date").alias("day_of_week"))


def _duckdb_days() -> str:
    parts = []
    for feed, cols in TIMESTAMP_COLUMNS.items():
        for c in cols:
            parts.append(f"SELECT CAST({duckdb_timestamp(c)} AS DATE) AS d FROM {feed}")
    return "\nUNION\n".join(parts)


DIM_DATE_SQL = f"""
WITH days AS (
{_duckdb_days()}
)
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INT) AS date_key, d AS full_date,
       CAST(year(d) AS INT) AS year, CAST(quarter(d) AS INT) AS quarter,
       CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day_of_month,
       CAST(dayofweek(d) + 1 AS INT) AS day_of_week
FROM days WHERE d IS NOT NULL
"""


def dim_product(products: DataFrame, category: DataFrame) -> DataFrame:
    """Every products row (repeats kept) with its category replaced by ``category_key``.

    Products whose category is null or has no translation are dropped by the
    inner join; a category with two English names gives two rows.
    """
    rows = products.join(
        category.select("category_key", F.col("category_name").alias("product_category_name")),
        "product_category_name", "inner"
    ).select(
        "product_id", "category_key",
        *[F.col(f"product_{m}").alias(m) for m in PRODUCT_MEASURES])
    return _keyed(rows, ("product_id", "category_key", *PRODUCT_MEASURES), "product_key")


DIM_PRODUCT_SQL = f"""
WITH dim_category AS ({DIM_CATEGORY_SQL}),
rows AS (
    SELECT p.product_id, c.category_key, p.product_name_length AS name_length,
           p.product_description_length AS description_length,
           p.product_photos_qty AS photos_qty, p.product_weight_g AS weight_g,
           p.product_length_cm AS length_cm, p.product_height_cm AS height_cm,
           p.product_width_cm AS width_cm
    FROM products p JOIN dim_category c ON c.category_name = p.product_category_name
)
SELECT CAST(row_number() OVER (ORDER BY product_id NULLS FIRST, category_key NULLS FIRST,
            name_length NULLS FIRST, description_length NULLS FIRST, photos_qty NULLS FIRST,
            weight_g NULLS FIRST, length_cm NULLS FIRST, height_cm NULLS FIRST,
            width_cm NULLS FIRST) AS BIGINT) AS product_key,
       product_id, category_key, name_length, description_length, photos_qty, weight_g,
       length_cm, height_cm, width_cm
FROM rows
"""


def person_keys(customers: DataFrame) -> DataFrame:
    """Dense ``person_key`` 1..N per distinct non-null customer_unique_id, in code-point order."""
    ids = customers.select("customer_unique_id") \
        .where(F.col("customer_unique_id").isNotNull()).distinct()
    return assign_dense_keys(ids, ["customer_unique_id"], "person_key") \
        .select("customer_unique_id", "person_key")


ASSIGN_SURROGATE_KEYS_SQL = """
SELECT customer_unique_id,
       CAST(row_number() OVER (ORDER BY customer_unique_id) AS BIGINT) AS person_key
FROM (SELECT DISTINCT customer_unique_id FROM customers WHERE customer_unique_id IS NOT NULL)
"""
