"""Item-sales analyses: categories, products, sellers, baskets and reconciliation.

Sales are item prices (freight excluded unless named); every query works on
distinct item rows, so re-sent lines count once.  Lines are summed per
product, seller or order *before* they meet the smaller catalogue tables:
a popular product or a seller holding a large share of lines collapses to
one row by map-side partial aggregation before any join or shuffle on it.
Matches against catalogue rows keep their multiplicity, so a product with
two distinct rows counts its sales twice, as a row-level join would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.ranking import rank_by, top_k_per_group
from bazaar.functions.timestamps import duckdb_timestamp, parse_feed_timestamp
from bazaar.operators.orders import (
    PERSON_ORDERS_SQL, VALID_ORDERS_SQL, distinct_reviews, item_lines, payment_lines, person_purchases,
    valid_deliveries, valid_purchases)


def _translated_products(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """(product_id, category_name), once per distinct product row and matching translation row."""
    names = category_translation.distinct().select(
        F.col("product_category_name").alias("category_name"))
    return products.distinct().select("product_id", F.col("product_category_name")
                                      .alias("category_name")) \
        .join(names, "category_name", "inner")


def category_sales(order_items: DataFrame, products: DataFrame,
                   category_translation: DataFrame) -> DataFrame:
    """Item price summed per translated source category name."""
    lines = item_lines(order_items, "product_id", "price")
    per_product = lines.groupBy("product_id").agg(F.sum("price").alias("sales"))
    return per_product.join(_translated_products(products, category_translation), "product_id") \
        .groupBy("category_name") \
        .agg(F.sum("sales").cast("decimal(28,2)").alias("total_sales"))


def top_categories(order_items: DataFrame, products: DataFrame,
                   category_translation: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with the largest item sales, ties by name."""
    return category_sales(order_items, products, category_translation) \
        .orderBy(F.col("total_sales").desc(), F.col("category_name").asc()).limit(n)


_CATEGORY_SALES_SQL = """
WITH cs AS (
    SELECT t.product_category_name AS category_name, sum(i.price) AS total_sales
    FROM (SELECT DISTINCT * FROM order_items) i
    JOIN (SELECT DISTINCT * FROM products) p ON p.product_id = i.product_id
    JOIN (SELECT DISTINCT * FROM category_translation) t
      ON t.product_category_name = p.product_category_name
    GROUP BY 1
)"""

TOP_CATEGORIES_SQL = _CATEGORY_SALES_SQL + """
SELECT category_name, CAST(total_sales AS DECIMAL(28,2)) AS total_sales FROM cs
ORDER BY total_sales DESC, category_name LIMIT 10
"""


def top_categories_report(order_items: DataFrame, products: DataFrame,
                          category_translation: DataFrame) -> DataFrame:
    """The five best-selling categories, with the source column names."""
    return top_categories(order_items, products, category_translation, n=5).select(
        F.col("category_name").alias("product_category_name"),
        F.col("total_sales").alias("price"))


TOP_CATEGORIES_REPORT_SQL = _CATEGORY_SALES_SQL + """
SELECT category_name AS product_category_name, CAST(total_sales AS DECIMAL(28,2)) AS price
FROM cs ORDER BY total_sales DESC, category_name LIMIT 5
"""


def order_totals(order_items: DataFrame) -> DataFrame:
    """Each order's basket value: total price, total freight and their sum."""
    return item_lines(order_items, "price", "freight_value").groupBy("order_id").agg(
        F.sum("price").alias("price"), F.sum("freight_value").alias("freight_value")) \
        .withColumn("total_value", F.col("price") + F.col("freight_value"))


ORDER_TOTALS_SQL = """
SELECT order_id, CAST(sum(price) AS DECIMAL(28,2)) AS price,
       CAST(sum(freight_value) AS DECIMAL(28,2)) AS freight_value,
       CAST(sum(price) + sum(freight_value) AS DECIMAL(29,2)) AS total_value
FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
"""


def seller_revenue_ranking(order_items: DataFrame) -> DataFrame:
    """Every seller's lines, sales and freight, ranked by sales (ties share a rank)."""
    per_seller = item_lines(order_items, "seller_id", "price", "freight_value").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("sales"),
        F.sum("freight_value").alias("freight"))
    return rank_by(per_seller, "sales", "seller_id", "sales_rank") \
        .select("seller_id", "items", "sales", "freight", "sales_rank")


SELLER_REVENUE_RANKING_SQL = """
WITH s AS (
    SELECT seller_id, count(*) AS items, sum(price) AS sales, sum(freight_value) AS freight
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY seller_id
)
SELECT seller_id, CAST(items AS BIGINT) AS items, CAST(sales AS DECIMAL(28,2)) AS sales,
       CAST(freight AS DECIMAL(28,2)) AS freight,
       CAST(rank() OVER (ORDER BY sales DESC) AS INT) AS sales_rank
FROM s
"""


def top_products_per_category(order_items: DataFrame, products: DataFrame,
                              k: int = 3) -> DataFrame:
    """The ``k`` best-selling products of each source category (null category left out)."""
    per_product = item_lines(order_items, "product_id", "price").groupBy("product_id").agg(F.sum("price").alias("sales"))
    cats = products.distinct().select("product_id", "product_category_name") \
        .where(F.col("product_category_name").isNotNull())
    sales = per_product.join(cats, "product_id") \
        .groupBy("product_category_name", "product_id") \
        .agg(F.sum("sales").cast("decimal(28,2)").alias("sales"))
    top = top_k_per_group(sales, ["product_category_name"],
                          [F.col("sales").desc(), F.col("product_id").asc()], k,
                          "product_rank", spread_by="product_id")
    return top.select("product_category_name", "product_rank", "product_id", "sales")


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH s AS (
    SELECT p.product_category_name, i.product_id, sum(i.price) AS sales
    FROM (SELECT DISTINCT * FROM order_items) i
    JOIN (SELECT DISTINCT * FROM products) p ON p.product_id = i.product_id
    WHERE p.product_category_name IS NOT NULL
    GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY product_category_name
                                 ORDER BY sales DESC, product_id) AS rn FROM s
)
SELECT product_category_name, CAST(rn AS INT) AS product_rank, product_id,
       CAST(sales AS DECIMAL(28,2)) AS sales
FROM r WHERE rn <= 3
"""


def freight_ratio_by_category(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Freight relative to item price per source category (null category its own group)."""
    per_product = item_lines(order_items, "product_id", "price", "freight_value").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"))
    cats = products.distinct().select("product_id", "product_category_name")
    return per_product.join(cats, "product_id").groupBy("product_category_name").agg(
        F.sum("items").alias("items"),
        F.sum("price").cast("decimal(28,2)").alias("price"),
        F.sum("freight").cast("decimal(28,2)").alias("freight"),
    ).withColumn("freight_ratio",
                 F.when(F.col("price") != 0,
                        F.col("freight").cast("double") / F.col("price").cast("double")))


FREIGHT_RATIO_BY_CATEGORY_SQL = """
SELECT p.product_category_name, CAST(count(*) AS BIGINT) AS items,
       CAST(sum(i.price) AS DECIMAL(28,2)) AS price,
       CAST(sum(i.freight_value) AS DECIMAL(28,2)) AS freight,
       CASE WHEN sum(i.price) = 0 THEN NULL
            ELSE CAST(sum(i.freight_value) AS DOUBLE) / CAST(sum(i.price) AS DOUBLE) END
           AS freight_ratio
FROM (SELECT DISTINCT * FROM order_items) i
JOIN (SELECT DISTINCT * FROM products) p ON p.product_id = i.product_id
GROUP BY 1
"""


def basket_product_pairs(order_items: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` product pairs bought together in the most orders, ties by product ids.

    A basket is the distinct products of an order; each basket adds one to every
    pair it holds, so the work grows with the square of basket sizes.
    """
    basket = order_items.select("order_id", "product_id") \
        .where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull()).distinct()
    a = basket.select("order_id", F.col("product_id").alias("product_a"))
    b = basket.select("order_id", F.col("product_id").alias("product_b"))
    return a.join(b, "order_id").where(F.col("product_a") < F.col("product_b")) \
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")) \
        .orderBy(F.col("orders").desc(), "product_a", "product_b").limit(n)


BASKET_PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, CAST(count(*) AS BIGINT) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 ORDER BY orders DESC, product_a, product_b LIMIT 100
"""


def payment_item_reconciliation(order_items: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Paid value against item value (price plus freight) per order."""
    items = item_lines(order_items, "price", "freight_value").groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("items_value"))
    paid = payment_lines(order_payments).groupBy("order_id").agg(
        F.sum("payment_value").alias("paid_value"))
    both = items.join(paid, "order_id", "full_outer")
    return both.select(
        "order_id",
        F.coalesce("items_value", F.lit(0).cast("decimal(29,2)")).alias("items_value"),
        F.coalesce("paid_value", F.lit(0).cast("decimal(28,2)")).alias("paid_value"),
    ).withColumn("difference", F.col("paid_value") - F.col("items_value"))


PAYMENT_ITEM_RECONCILIATION_SQL = """
WITH i AS (SELECT order_id, sum(price + freight_value) AS v
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS v
      FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1)
SELECT coalesce(i.order_id, p.order_id) AS order_id,
       CAST(coalesce(i.v, 0) AS DECIMAL(29,2)) AS items_value,
       CAST(coalesce(p.v, 0) AS DECIMAL(28,2)) AS paid_value,
       CAST(coalesce(p.v, 0) - coalesce(i.v, 0) AS DECIMAL(30,2)) AS difference
FROM i FULL OUTER JOIN p ON i.order_id = p.order_id
"""


def orders_missing_children(order_headers: DataFrame, order_items: DataFrame,
                            order_payments: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Orders lacking item lines, payments or a review.

    The four id columns are tagged and unioned, then grouped once by
    ``order_id``; duplicates collapse map-side, and no join is needed.
    """
    def tagged(df: DataFrame, tag: str) -> DataFrame:
        return df.select("order_id").where(F.col("order_id").isNotNull()) \
            .withColumn("tag", F.lit(tag))

    tags = tagged(order_headers, "h").unionByName(tagged(order_items, "i")) \
        .unionByName(tagged(order_payments, "p")).unionByName(tagged(order_reviews, "r"))
    flags = tags.groupBy("order_id").agg(
        *[F.max(F.col("tag") == t).alias(name) for t, name in
          (("h", "has_header"), ("i", "has_items"), ("p", "has_payments"), ("r", "has_review"))])
    return flags.where(F.col("has_header") & ~(F.col("has_items") & F.col("has_payments")
                                                & F.col("has_review"))) \
        .select("order_id", "has_items", "has_payments", "has_review")


ORDERS_MISSING_CHILDREN_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM order_headers WHERE order_id IS NOT NULL),
f AS (
    SELECT o.order_id,
           EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id) AS has_items,
           EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id = o.order_id) AS has_payments,
           EXISTS (SELECT 1 FROM order_reviews r WHERE r.order_id = o.order_id) AS has_review
    FROM o
)
SELECT * FROM f WHERE NOT (has_items AND has_payments AND has_review)
"""


def review_score_by_category(order_reviews: DataFrame, order_items: DataFrame,
                             products: DataFrame) -> DataFrame:
    """Mean review score and share of 1-2 scores per category bought in the reviewed orders."""
    order_cats = order_items.select("order_id", "product_id").distinct() \
        .join(products.distinct().select("product_id", "product_category_name"), "product_id") \
        .where(F.col("product_category_name").isNotNull()) \
        .select("order_id", "product_category_name").distinct()
    reviews = distinct_reviews(order_reviews).where(F.col("review_score").isNotNull()) \
        .select("order_id", "review_score")
    return reviews.join(order_cats, "order_id").groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("review_score").cast("double")).alias("avg_score"),
        F.avg(F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0)).alias("low_share"))


REVIEW_SCORE_BY_CATEGORY_SQL = """
WITH oc AS (
    SELECT DISTINCT i.order_id, p.product_category_name
    FROM (SELECT DISTINCT * FROM order_items) i
    JOIN (SELECT DISTINCT * FROM products) p ON p.product_id = i.product_id
    WHERE p.product_category_name IS NOT NULL
)
SELECT oc.product_category_name, CAST(count(*) AS BIGINT) AS reviews,
       avg(CAST(r.review_score AS DOUBLE)) AS avg_score,
       avg(CASE WHEN r.review_score <= 2 THEN 1.0 ELSE 0.0 END)::DOUBLE AS low_share
FROM (SELECT DISTINCT * FROM order_reviews WHERE review_score IS NOT NULL) r
JOIN oc ON oc.order_id = r.order_id
GROUP BY 1
"""


def sales_rollup_by_month_category(order_items: DataFrame, products: DataFrame,
                                   order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Item sales per (year, month, category) with month, year and grand subtotals.

    Lines are reduced to (year, month, product) sums before the catalogue
    join, and the roll-up runs over the small (year, month, category) table.
    """
    orders = valid_purchases(order_headers, customers).select(
        "order_id", F.year("purchase_ts").alias("year"), F.month("purchase_ts").alias("month"))
    per_product = item_lines(order_items, "product_id", "price").join(orders, "order_id") \
        .groupBy("year", "month", "product_id").agg(F.sum("price").alias("sales"))
    cats = products.distinct().select("product_id", "product_category_name")
    base = per_product.join(cats, "product_id") \
        .groupBy("year", "month", "product_category_name").agg(F.sum("sales").alias("sales"))
    rolled = base.rollup("year", "month", "product_category_name").agg(
        F.sum("sales").cast("decimal(28,2)").alias("sales"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "category").when(F.col("_gid") == 1, "month") \
        .when(F.col("_gid") == 3, "year").otherwise("all")
    return rolled.select(level.alias("level"), "year", "month", "product_category_name", "sales")


SALES_ROLLUP_BY_MONTH_CATEGORY_SQL = f"""
WITH {VALID_ORDERS_SQL},
b AS (
    SELECT CAST(year(v.purchase_ts) AS INT) AS year, CAST(month(v.purchase_ts) AS INT) AS month,
           p.product_category_name, i.price
    FROM (SELECT DISTINCT * FROM order_items) i
    JOIN valid_orders v ON v.order_id = i.order_id
    JOIN (SELECT DISTINCT * FROM products) p ON p.product_id = i.product_id
)
SELECT CASE grouping(year, month, product_category_name)
            WHEN 0 THEN 'category' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, month, product_category_name, CAST(sum(price) AS DECIMAL(28,2)) AS sales
FROM b GROUP BY ROLLUP (year, month, product_category_name)
"""


def seller_customer_state_flows(order_items: DataFrame, sellers: DataFrame,
                                order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Item lines and sales between each seller state and customer state."""
    orders = valid_purchases(order_headers, customers).select("order_id", "customer_id")
    per_pair = item_lines(order_items, "seller_id", "price").join(orders, "order_id") \
        .groupBy("seller_id", "customer_id") \
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("sales"))
    seller_states = sellers.distinct().select(
        "seller_id", F.col("seller_state"))
    customer_states = customers.distinct().select("customer_id", F.col("customer_state"))
    return per_pair.join(seller_states, "seller_id").join(customer_states, "customer_id") \
        .groupBy("seller_state", "customer_state").agg(
            F.sum("lines").alias("item_lines"),
            F.sum("sales").cast("decimal(28,2)").alias("sales"))


SELLER_CUSTOMER_STATE_FLOWS_SQL = f"""
WITH {VALID_ORDERS_SQL}
SELECT s.seller_state, c.customer_state, CAST(count(*) AS BIGINT) AS item_lines,
       CAST(sum(i.price) AS DECIMAL(28,2)) AS sales
FROM (SELECT DISTINCT * FROM order_items) i
JOIN (SELECT DISTINCT * FROM sellers) s ON s.seller_id = i.seller_id
JOIN valid_orders v ON v.order_id = i.order_id
JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = v.customer_id
GROUP BY 1, 2
"""


def seller_scorecard(order_items: DataFrame, order_headers: DataFrame, customers: DataFrame,
                     order_reviews: DataFrame) -> DataFrame:
    """Per seller: orders served, sales, mean review score and on-time delivery share."""
    order_ids = valid_purchases(order_headers, customers).select("order_id").distinct()
    lines = item_lines(order_items, "seller_id", "price").join(order_ids, "order_id", "left_semi")
    seller_orders = lines.select("seller_id", "order_id").distinct()
    sales = lines.groupBy("seller_id").agg(F.sum("price").alias("sales"))
    reviews = distinct_reviews(order_reviews).where(F.col("review_score").isNotNull()) \
        .select("order_id", "review_score")
    # Review scores are averaged through per-order sums, so a seller's
    # reviews are never gathered row by row.
    review_sums = reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("_score_sum"), F.count(F.lit(1)).alias("_score_n"))
    delivered = valid_deliveries(order_headers, customers) \
        .groupBy("order_id").agg(F.min(F.col("delivered_ts") <= F.col("estimate_ts"))
                                 .alias("_on_time"))
    per_order = seller_orders.join(review_sums, "order_id", "left") \
        .join(delivered, "order_id", "left")
    card = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_score_sum").alias("_score_sum"), F.sum("_score_n").alias("_score_n"),
        F.count("_on_time").alias("_delivered"),
        F.count_if(F.col("_on_time")).alias("_on_time"))
    return card.join(sales, "seller_id").select(
        "seller_id", "orders",
        F.col("sales").cast("decimal(28,2)").alias("sales"),
        F.try_divide(F.col("_score_sum").cast("double"), F.col("_score_n").cast("double"))
        .alias("avg_review_score"),
        F.try_divide(F.col("_on_time").cast("double"), F.col("_delivered").cast("double"))
        .alias("on_time_share"))


SELLER_SCORECARD_SQL = f"""
WITH {VALID_ORDERS_SQL},
lines AS (SELECT * FROM (SELECT DISTINCT * FROM order_items)
          WHERE order_id IN (SELECT order_id FROM valid_orders)),
so AS (SELECT DISTINCT seller_id, order_id FROM lines),
sales AS (SELECT seller_id, sum(price) AS sales FROM lines GROUP BY 1),
rv AS (SELECT so.seller_id, avg(CAST(r.review_score AS DOUBLE)) AS avg_review_score
       FROM so JOIN (SELECT DISTINCT * FROM order_reviews WHERE review_score IS NOT NULL) r
         ON r.order_id = so.order_id GROUP BY 1),
dl AS (SELECT order_id, bool_and(delivered_ts <= estimate_ts) AS on_time FROM valid_orders
       WHERE order_status = 'delivered' AND delivered_ts IS NOT NULL GROUP BY 1),
ot AS (SELECT so.seller_id, avg(CASE WHEN dl.on_time THEN 1.0 ELSE 0.0 END)::DOUBLE AS on_time_share
       FROM so JOIN dl ON dl.order_id = so.order_id GROUP BY 1),
cnt AS (SELECT seller_id, count(*) AS orders FROM so GROUP BY 1)
SELECT cnt.seller_id, CAST(cnt.orders AS BIGINT) AS orders,
       CAST(sales.sales AS DECIMAL(28,2)) AS sales, rv.avg_review_score, ot.on_time_share
FROM cnt JOIN sales USING (seller_id) LEFT JOIN rv USING (seller_id) LEFT JOIN ot USING (seller_id)
"""


def review_response_times(order_reviews: DataFrame) -> DataFrame:
    """Per month of review creation: reviews, mean and longest answer time in hours."""
    r = distinct_reviews(order_reviews).withColumns({
        "_c": parse_feed_timestamp("review_creation_date"),
        "_a": parse_feed_timestamp("review_answer_timestamp"),
    }).where(F.col("_c").isNotNull() & F.col("_a").isNotNull())
    hours = F.timestamp_diff("SECOND", F.col("_c"), F.col("_a")).cast("double") / F.lit(3600.0)
    return r.groupBy(F.year("_c").alias("year"), F.month("_c").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"),
        F.count_if(F.col("_a") < F.col("_c")).alias("answered_before_creation"))


REVIEW_RESPONSE_TIMES_SQL = f"""
WITH r AS (
    SELECT {duckdb_timestamp('review_creation_date')} AS c,
           {duckdb_timestamp('review_answer_timestamp')} AS a
    FROM (SELECT DISTINCT * FROM order_reviews)
)
SELECT CAST(year(c) AS INT) AS year, CAST(month(c) AS INT) AS month,
       CAST(count(*) AS BIGINT) AS reviews,
       avg(CAST(epoch(a) - epoch(c) AS DOUBLE) / 3600.0) AS avg_hours,
       max(CAST(epoch(a) - epoch(c) AS DOUBLE) / 3600.0) AS max_hours,
       CAST(count(*) FILTER (WHERE a < c) AS BIGINT) AS answered_before_creation
FROM r WHERE c IS NOT NULL AND a IS NOT NULL GROUP BY 1, 2
"""



def seller_monthly_sales_growth(order_items: DataFrame, order_headers: DataFrame,
                                customers: DataFrame) -> DataFrame:
    """Per seller and purchase month: item lines, sales and the change from the
    seller's previous active month.

    Lines are summed per (order, seller) before the join with valid orders and
    per (seller, month) after it, so the ordered window only sees one row per
    seller and active month: its partitions are bounded by the calendar even
    for a seller holding most of the lines.  ``growth`` is NULL for a seller's
    first month and when the previous month sold nothing.
    """
    orders = valid_purchases(order_headers, customers).select(
        "order_id", F.year("purchase_ts").alias("year"), F.month("purchase_ts").alias("month"))
    per_order = item_lines(order_items, "seller_id", "price").where(F.col("seller_id").isNotNull()) \
        .groupBy("order_id", "seller_id") \
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("sales"))
    monthly = per_order.join(orders, "order_id") \
        .groupBy("seller_id", "year", "month") \
        .agg(F.sum("lines").alias("item_lines"),
             F.sum("sales").cast("decimal(28,2)").alias("sales"))
    w = Window.partitionBy("seller_id").orderBy("year", "month")
    prev = monthly.withColumns({
        "prev_year": F.lag("year").over(w),
        "prev_month": F.lag("month").over(w),
        "prev_sales": F.lag("sales").over(w),
    })
    return prev.select(
        "seller_id", "year", "month", "item_lines", "sales",
        "prev_year", "prev_month", "prev_sales",
        (F.col("sales") - F.col("prev_sales")).cast("decimal(28,2)").alias("sales_change"),
        F.when(F.col("prev_sales") != 0,
               F.col("sales").cast("double") / F.col("prev_sales").cast("double") - F.lit(1.0))
        .alias("growth"))


SELLER_MONTHLY_SALES_GROWTH_SQL = f"""
WITH {VALID_ORDERS_SQL},
m AS (
    SELECT i.seller_id, CAST(year(v.purchase_ts) AS INT) AS year,
           CAST(month(v.purchase_ts) AS INT) AS month,
           CAST(count(*) AS BIGINT) AS item_lines, CAST(sum(i.price) AS DECIMAL(28,2)) AS sales
    FROM (SELECT DISTINCT * FROM order_items) i
    JOIN valid_orders v ON v.order_id = i.order_id
    WHERE i.seller_id IS NOT NULL
    GROUP BY 1, 2, 3
),
p AS (
    SELECT *,
        lag(year) OVER (PARTITION BY seller_id ORDER BY year, month) AS prev_year,
        lag(month) OVER (PARTITION BY seller_id ORDER BY year, month) AS prev_month,
        lag(sales) OVER (PARTITION BY seller_id ORDER BY year, month) AS prev_sales
    FROM m
)
SELECT seller_id, year, month, item_lines, sales, prev_year, prev_month, prev_sales,
       CAST(sales - prev_sales AS DECIMAL(28,2)) AS sales_change,
       CASE WHEN prev_sales <> 0 THEN CAST(sales AS DOUBLE) / CAST(prev_sales AS DOUBLE) - 1.0 END
           AS growth
FROM p
"""


def delivery_delay_by_seller_state(order_items: DataFrame, sellers: DataFrame,
                                   order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Late-delivery share and mean delays per seller state and customer state.

    Counts delivered valid orders once per (seller state, customer state) they
    connect: an order with sellers in two states counts in both.  ``avg_delay_days``
    is delivery minus estimate (negative when early); ``avg_delivery_days`` is
    delivery minus purchase.  Orders are reduced to per-(account, seller state)
    sums before the account lookup, so one account with a large share of orders
    is combined map-side instead of being carried row by row through a join.
    """
    delivered = valid_deliveries(order_headers, customers).select(
        "order_id", "customer_id",
        (F.col("delivered_ts") > F.col("estimate_ts")).alias("_late"),
        F.timestamp_diff("SECOND", F.col("estimate_ts"), F.col("delivered_ts")).alias("_delay"),
        F.timestamp_diff("SECOND", F.col("purchase_ts"), F.col("delivered_ts")).alias("_took"))
    seller_states = sellers.select("seller_id", "seller_state").distinct()
    order_states = order_items.select("order_id", "seller_id").distinct() \
        .join(seller_states, "seller_id").select("order_id", "seller_state").distinct()
    per_account = delivered.join(order_states, "order_id") \
        .groupBy("customer_id", "seller_state").agg(
            F.count(F.lit(1)).alias("_n"), F.count_if("_late").alias("_late"),
            F.sum("_delay").alias("_delay"), F.sum("_took").alias("_took"))
    account_states = customers.distinct().select("customer_id", "customer_state")
    flows = per_account.join(account_states, "customer_id") \
        .groupBy("seller_state", "customer_state").agg(
            F.sum("_n").alias("delivered_orders"), F.sum("_late").alias("late_orders"),
            F.sum("_delay").alias("_delay"), F.sum("_took").alias("_took"))
    n = F.col("delivered_orders").cast("double")
    return flows.select(
        "seller_state", "customer_state", "delivered_orders", "late_orders",
        (F.col("late_orders").cast("double") / n).alias("late_share"),
        (F.col("_delay").cast("double") / n / F.lit(86400.0)).alias("avg_delay_days"),
        (F.col("_took").cast("double") / n / F.lit(86400.0)).alias("avg_delivery_days"))


DELIVERY_DELAY_BY_SELLER_STATE_SQL = f"""
WITH {VALID_ORDERS_SQL},
d AS (
    SELECT order_id, customer_id, delivered_ts > estimate_ts AS late,
           epoch(delivered_ts) - epoch(estimate_ts) AS delay,
           epoch(delivered_ts) - epoch(purchase_ts) AS took
    FROM valid_orders WHERE order_status = 'delivered' AND delivered_ts IS NOT NULL
),
os AS (
    SELECT DISTINCT i.order_id, s.seller_state
    FROM (SELECT DISTINCT order_id, seller_id FROM order_items) i
    JOIN (SELECT DISTINCT seller_id, seller_state FROM sellers) s ON s.seller_id = i.seller_id
)
SELECT os.seller_state, c.customer_state,
       CAST(count(*) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE d.late) AS BIGINT) AS late_orders,
       CAST(count(*) FILTER (WHERE d.late) AS DOUBLE) / count(*) AS late_share,
       CAST(sum(d.delay) AS DOUBLE) / count(*) / 86400.0 AS avg_delay_days,
       CAST(sum(d.took) AS DOUBLE) / count(*) / 86400.0 AS avg_delivery_days
FROM d JOIN os ON os.order_id = d.order_id
JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = d.customer_id
GROUP BY 1, 2
"""


def seller_repeat_buyers(order_items: DataFrame, order_headers: DataFrame,
                         customers: DataFrame) -> DataFrame:
    """Per seller: persons who bought from it, those who came back in another
    order, and the repeat share.

    Buyers are persons (``customer_unique_id``), so one person behind several
    accounts counts once.  The (seller, person, order) triples are reduced
    map-side before each shuffle, which hashes on the person too, so a seller
    holding a large share of lines is spread over many tasks until the last,
    already-combined, per-seller sum.
    """
    buyers = person_purchases(order_headers, customers).select("order_id", "customer_unique_id")
    lines = order_items.select("order_id", "seller_id") \
        .where(F.col("seller_id").isNotNull()).distinct()
    per_buyer = lines.join(buyers, "order_id") \
        .groupBy("seller_id", "customer_unique_id") \
        .agg(F.count_distinct("order_id").alias("_orders"))
    return per_buyer.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("_orders") > 1).alias("repeat_buyers"),
        F.sum("_orders").alias("buyer_orders")
    ).withColumn("repeat_share",
                 F.col("repeat_buyers").cast("double") / F.col("buyers").cast("double"))


SELLER_REPEAT_BUYERS_SQL = "WITH " + PERSON_ORDERS_SQL + """,
sb AS (
    SELECT i.seller_id, p.customer_unique_id, count(DISTINCT i.order_id) AS n
    FROM (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL) i
    JOIN person_orders p ON p.order_id = i.order_id
    GROUP BY 1, 2
)
SELECT seller_id, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeat_buyers,
       CAST(sum(n) AS BIGINT) AS buyer_orders,
       CAST(count(*) FILTER (WHERE n > 1) AS DOUBLE) / count(*) AS repeat_share
FROM sb GROUP BY 1
"""


# Lower bounds, in grams, of the parcel weight bands; the last band is open.
WEIGHT_BAND_LOWER_BOUNDS_G = (0, 250, 500, 1000, 2000, 5000, 10000, 20000)


def _weight_band(weight: str) -> tuple:
    """(lower, upper) gram bounds of a weight's band; NULL for a missing or negative weight."""
    w = F.col(weight)
    lower = F.lit(None).cast("int")
    upper = F.lit(None).cast("int")
    bounds = WEIGHT_BAND_LOWER_BOUNDS_G
    for i, lo in enumerate(bounds):
        hi = bounds[i + 1] if i + 1 < len(bounds) else None
        lower = F.when(w >= lo, F.lit(lo)).otherwise(lower)
        upper = F.when(w >= lo, F.lit(hi).cast("int")).otherwise(upper)
    return lower, upper


def freight_by_weight_band(order_items: DataFrame, products: DataFrame,
                           sellers: DataFrame) -> DataFrame:
    """Freight per product weight band and seller state.

    Per (band, seller state): item lines, item price, freight, mean freight per
    line and freight relative to price.  Lines are summed per (product,
    seller) before meeting the catalogue and the seller list, whose repeated
    rows keep their multiplicity as in the other catalogue joins.
    """
    per_pair = item_lines(order_items, "product_id", "seller_id", "price", "freight_value") \
        .groupBy("product_id", "seller_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_price"),
        F.sum("freight_value").alias("_freight"))
    lower, upper = _weight_band("product_weight_g")
    bands = products.distinct().select("product_id", lower.alias("weight_band_min_g"),
                                       upper.alias("weight_band_max_g"))
    states = sellers.distinct().select("seller_id", "seller_state")
    out = per_pair.join(bands, "product_id").join(states, "seller_id") \
        .groupBy("weight_band_min_g", "weight_band_max_g", "seller_state").agg(
            F.sum("_items").alias("items"),
            F.sum("_price").cast("decimal(28,2)").alias("price"),
            F.sum("_freight").cast("decimal(28,2)").alias("freight"))
    return out.select(
        "weight_band_min_g", "weight_band_max_g", "seller_state", "items", "price", "freight",
        (F.col("freight").cast("double") / F.col("items").cast("double")).alias("avg_freight"),
        F.when(F.col("price") != 0, F.col("freight").cast("double") / F.col("price").cast("double"))
        .alias("freight_ratio"))


FREIGHT_BY_WEIGHT_BAND_SQL = """
WITH bounds AS (
    SELECT lo, lead(lo) OVER (ORDER BY lo) AS hi
    FROM (SELECT unnest([0, 250, 500, 1000, 2000, 5000, 10000, 20000]) AS lo)
),
p AS (
    SELECT p.product_id, b.lo AS weight_band_min_g, b.hi AS weight_band_max_g
    FROM (SELECT DISTINCT * FROM products) p
    LEFT JOIN bounds b ON p.product_weight_g >= b.lo
                      AND (b.hi IS NULL OR p.product_weight_g < b.hi)
)
SELECT p.weight_band_min_g, p.weight_band_max_g, s.seller_state,
       CAST(count(*) AS BIGINT) AS items,
       CAST(sum(i.price) AS DECIMAL(28,2)) AS price,
       CAST(sum(i.freight_value) AS DECIMAL(28,2)) AS freight,
       CAST(sum(i.freight_value) AS DOUBLE) / count(*) AS avg_freight,
       CASE WHEN sum(i.price) = 0 THEN NULL
            ELSE CAST(sum(i.freight_value) AS DOUBLE) / CAST(sum(i.price) AS DOUBLE) END
           AS freight_ratio
FROM (SELECT DISTINCT * FROM order_items) i
JOIN p ON p.product_id = i.product_id
JOIN (SELECT DISTINCT * FROM sellers) s ON s.seller_id = i.seller_id
GROUP BY 1, 2, 3
"""


def seller_category_concentration(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per seller, the categories it sells in and the sum of their squared shares of its sales.

    A line counts once per distinct product row that it matches; the products
    are reduced to a count per category first, so text is never shuffled.
    """
    lines = order_items.select("order_id", "order_item_id", "seller_id", "product_id", "price").distinct() \
        .groupBy("seller_id", "product_id").agg(F.sum("price").alias("sales"))
    matches = products.distinct().where(F.col("product_category_name").isNotNull()) \
        .groupBy("product_id", "product_category_name").agg(F.count(F.lit(1)).alias("matches"))
    per_category = lines.join(matches, "product_id").groupBy("seller_id", "product_category_name") \
        .agg(F.sum(F.col("sales") * F.col("matches")).alias("sales"))
    amount = F.col("sales").cast("double")
    totals = per_category.groupBy("seller_id").agg(
        F.sort_array(F.collect_list("product_category_name")).alias("categories"),
        F.sum("sales").cast("decimal(28,2)").alias("total"), F.sum(amount * amount).alias("squares"))
    total = F.col("total").cast("double")
    return totals.select("seller_id", "categories", F.col("total").alias("sales"),
                         F.when(F.col("total") != 0, F.col("squares") / (total * total)).alias("concentration"))


SELLER_CATEGORY_CONCENTRATION_SQL = """
WITH per_category AS (
    SELECT i.seller_id, p.product_category_name AS category, sum(i.price) AS sales
    FROM (SELECT DISTINCT * FROM order_items) i
    JOIN (SELECT DISTINCT * FROM products) p ON p.product_id = i.product_id
    WHERE p.product_category_name IS NOT NULL
    GROUP BY ALL
),
totals AS (SELECT seller_id, sum(sales) AS total FROM per_category GROUP BY seller_id)
SELECT seller_id, list(category ORDER BY category) AS categories, CAST(any_value(total) AS DECIMAL(28,2)) AS sales,
       CASE WHEN any_value(total) <> 0 THEN sum(power(CAST(sales AS DOUBLE) / CAST(total AS DOUBLE), 2)) END
           AS concentration
FROM per_category JOIN totals USING (seller_id) GROUP BY seller_id
"""


def review_answer_lag_by_score(order_reviews: DataFrame) -> DataFrame:
    """Per review score, the reviews and the mean and exact median hours from creation to answer."""
    lag = F.timestamp_diff("SECOND", parse_feed_timestamp("review_creation_date"),
                           parse_feed_timestamp("review_answer_timestamp"))
    return distinct_reviews(order_reviews).select("review_score", (lag / 3600).alias("hours")) \
        .where(F.col("review_score").isNotNull() & F.col("hours").isNotNull()) \
        .groupBy("review_score").agg(F.count(F.lit(1)).alias("reviews"), F.avg("hours").alias("avg_hours"),
                                     F.median("hours").alias("median_hours"))


REVIEW_ANSWER_LAG_BY_SCORE_SQL = f"""
SELECT review_score, count(*) AS reviews, avg(hours) AS avg_hours, median(hours) AS median_hours
FROM (SELECT review_score, date_diff('second', {duckdb_timestamp('review_creation_date')},
                                     {duckdb_timestamp('review_answer_timestamp')}) / 3600 AS hours
      FROM (SELECT DISTINCT * FROM order_reviews))
WHERE review_score IS NOT NULL AND hours IS NOT NULL
GROUP BY review_score
"""


def category_return_rate(order_headers: DataFrame, customers: DataFrame, order_items: DataFrame,
                         products: DataFrame) -> DataFrame:
    """Per purchase month and product category, the share of orders canceled and the sales value they held.

    An order counts once per category.  A null category is one of its own;
    lines of unknown products are left out.
    """
    orders = valid_purchases(order_headers, customers, "order_status").select(
        "order_id", F.year("purchase_ts").alias("year"), F.month("purchase_ts").alias("month"),
        (F.col("order_status") == "canceled").alias("canceled"))
    categories = products.select("product_id", "product_category_name").distinct()
    # One row per order and category first, so orders needn't be told apart per category later.
    per_order = item_lines(order_items, "product_id", "price").join(categories, "product_id") \
        .groupBy("order_id", "product_category_name").agg(F.sum("price").alias("value"))
    held = F.coalesce(F.sum(F.when(F.col("canceled"), F.col("value"))), F.lit(0)).cast("decimal(28,2)")
    return per_order.join(orders, "order_id").groupBy("year", "month", "product_category_name").agg(
        F.count("*").alias("orders"), F.count_if("canceled").alias("canceled_orders"),
        (F.count_if("canceled") / F.count("*")).alias("canceled_share"), held.alias("canceled_value"))


CATEGORY_RETURN_RATE_SQL = f"""
WITH {VALID_ORDERS_SQL}
SELECT CAST(year(o.purchase_ts) AS INT) AS year, CAST(month(o.purchase_ts) AS INT) AS month, p.product_category_name,
       count(DISTINCT o.order_id) AS orders,
       count(DISTINCT o.order_id) FILTER (o.order_status = 'canceled') AS canceled_orders,
       count(DISTINCT o.order_id) FILTER (o.order_status = 'canceled') / count(DISTINCT o.order_id) AS canceled_share,
       CAST(coalesce(sum(i.price) FILTER (o.order_status = 'canceled'), 0) AS DECIMAL(28,2)) AS canceled_value
FROM valid_orders o JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
JOIN (SELECT DISTINCT product_id, product_category_name FROM products) p ON p.product_id = i.product_id
GROUP BY 1, 2, 3
"""
