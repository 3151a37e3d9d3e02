"""Revenue and order-volume analyses by purchase month.

Revenue is money paid (payments), never item price; installments are an
attribute, never a multiplier.  Every query counts each distinct payment row
once per valid order row with its ``order_id`` (see
:mod:`bazaar.operators.orders`), so payments of unknown orders count nowhere.

Each query ends in a month-level aggregate whose size is bounded by the
calendar, so windows over it (running totals, month shares) are cheap even
though they are not partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.timestamps import month_start
from bazaar.operators.orders import (
    VALID_ORDERS_SQL, counted_payments, distinct_reviews, valid_deliveries, valid_purchases)


def _month_cols(ts: str = "purchase_ts") -> dict:
    return {"year": F.year(ts), "month": F.month(ts)}


def paid_by_order_month(order_payments: DataFrame, order_headers: DataFrame,
                        customers: DataFrame, *columns: str) -> DataFrame:
    """Counted payments, with the named columns and the purchase year and month of their order."""
    orders = valid_purchases(order_headers, customers).select("order_id", "purchase_ts")
    return counted_payments(order_payments, orders, *columns).withColumns(_month_cols())


def monthly_revenue(order_payments: DataFrame, order_headers: DataFrame,
                    customers: DataFrame) -> DataFrame:
    """Total payment value per purchase year and month, in time order."""
    return paid_by_order_month(order_payments, order_headers, customers) \
        .groupBy("year", "month") \
        .agg(F.sum("payment_value").alias("total_revenue")) \
        .orderBy("year", "month")


MONTHLY_REVENUE_SQL = f"""
WITH {VALID_ORDERS_SQL}
SELECT CAST(year(v.purchase_ts) AS INT) AS year, CAST(month(v.purchase_ts) AS INT) AS month,
       CAST(sum(p.payment_value) AS DECIMAL(28,2)) AS total_revenue
FROM (SELECT DISTINCT * FROM order_payments) p JOIN valid_orders v ON v.order_id = p.order_id
GROUP BY 1, 2 ORDER BY 1, 2
"""


def monthly_revenue_report(order_payments: DataFrame, order_headers: DataFrame,
                           customers: DataFrame) -> DataFrame:
    """Monthly revenue keyed by the first day of the month, ascending."""
    orders = valid_purchases(order_headers, customers).select("order_id", "purchase_ts")
    return counted_payments(order_payments, orders) \
        .groupBy(month_start("purchase_ts").alias("month")) \
        .agg(F.sum("payment_value").alias("payment_value")) \
        .orderBy("month")


MONTHLY_REVENUE_REPORT_SQL = f"""
WITH {VALID_ORDERS_SQL}
SELECT CAST(date_trunc('month', v.purchase_ts) AS DATE) AS month,
       CAST(sum(p.payment_value) AS DECIMAL(28,2)) AS payment_value
FROM (SELECT DISTINCT * FROM order_payments) p JOIN valid_orders v ON v.order_id = p.order_id
GROUP BY 1 ORDER BY 1
"""


def average_order_value(order_payments: DataFrame, order_headers: DataFrame,
                        customers: DataFrame) -> DataFrame:
    """Paid orders, revenue and revenue per paid order, per purchase month."""
    return paid_by_order_month(order_payments, order_headers, customers) \
        .groupBy("year", "month") \
        .agg(F.count_distinct("order_id").alias("orders"),
             F.sum("payment_value").alias("revenue")) \
        .withColumn("avg_order_value",
                    F.col("revenue").cast("double") / F.col("orders").cast("double")) \
        .orderBy("year", "month")


AVERAGE_ORDER_VALUE_SQL = f"""
WITH {VALID_ORDERS_SQL}
SELECT CAST(year(v.purchase_ts) AS INT) AS year, CAST(month(v.purchase_ts) AS INT) AS month,
       CAST(count(DISTINCT p.order_id) AS BIGINT) AS orders,
       CAST(sum(p.payment_value) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(p.payment_value) AS DOUBLE) / count(DISTINCT p.order_id) AS avg_order_value
FROM (SELECT DISTINCT * FROM order_payments) p JOIN valid_orders v ON v.order_id = p.order_id
GROUP BY 1, 2 ORDER BY 1, 2
"""


def revenue_running_total(order_payments: DataFrame, order_headers: DataFrame,
                          customers: DataFrame) -> DataFrame:
    """Monthly revenue, its running total and the change from the previous calendar month."""
    monthly = paid_by_order_month(order_payments, order_headers, customers) \
        .groupBy("year", "month").agg(F.sum("payment_value").alias("revenue")) \
        .withColumn("_m", F.col("year") * 12 + F.col("month"))
    # One row per month: the unpartitioned window is over a calendar-sized table.
    in_time = Window.orderBy("_m")
    running = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior_m = F.lag("_m").over(in_time)
    prior_rev = F.lag("revenue").over(in_time)
    return monthly.select(
        "year", "month", "revenue",
        F.sum("revenue").over(running).alias("cumulative_revenue"),
        F.when(prior_m == F.col("_m") - 1, F.col("revenue") - prior_rev)
        .alias("change_from_prior_month"),
    ).orderBy("year", "month")


REVENUE_RUNNING_TOTAL_SQL = f"""
WITH {VALID_ORDERS_SQL},
monthly AS (
    SELECT CAST(year(v.purchase_ts) AS INT) AS year, CAST(month(v.purchase_ts) AS INT) AS month,
           sum(p.payment_value) AS revenue
    FROM (SELECT DISTINCT * FROM order_payments) p JOIN valid_orders v ON v.order_id = p.order_id
    GROUP BY 1, 2
)
SELECT a.year, a.month, CAST(a.revenue AS DECIMAL(28,2)) AS revenue,
       CAST((SELECT sum(b.revenue) FROM monthly b
             WHERE b.year * 12 + b.month <= a.year * 12 + a.month) AS DECIMAL(38,2))
           AS cumulative_revenue,
       CAST(a.revenue - c.revenue AS DECIMAL(29,2)) AS change_from_prior_month
FROM monthly a
LEFT JOIN monthly c ON c.year * 12 + c.month = a.year * 12 + a.month - 1
ORDER BY a.year, a.month
"""


def payment_mix_by_month(order_payments: DataFrame, order_headers: DataFrame,
                         customers: DataFrame) -> DataFrame:
    """Payments and value per purchase month and method, with the method's share of the month."""
    mix = paid_by_order_month(order_payments, order_headers, customers, "payment_type") \
        .groupBy("year", "month", "payment_type") \
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("value"))
    month_total = F.sum("value").over(Window.partitionBy("year", "month"))
    return mix.withColumn(
        "value_share", F.try_divide(F.col("value").cast("double"), month_total.cast("double"))
    ).orderBy("year", "month", "payment_type")


PAYMENT_MIX_BY_MONTH_SQL = f"""
WITH {VALID_ORDERS_SQL},
mix AS (
    SELECT CAST(year(v.purchase_ts) AS INT) AS year, CAST(month(v.purchase_ts) AS INT) AS month,
           p.payment_type, count(*) AS payments, sum(p.payment_value) AS value
    FROM (SELECT DISTINCT * FROM order_payments) p JOIN valid_orders v ON v.order_id = p.order_id
    GROUP BY 1, 2, 3
)
SELECT year, month, payment_type, CAST(payments AS BIGINT) AS payments,
       CAST(value AS DECIMAL(28,2)) AS value,
       CASE WHEN sum(value) OVER (PARTITION BY year, month) = 0 THEN NULL
            ELSE CAST(value AS DOUBLE) / CAST(sum(value) OVER (PARTITION BY year, month) AS DOUBLE)
       END AS value_share
FROM mix ORDER BY 1, 2, 3
"""


def order_status_funnel(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders per purchase month and status."""
    return valid_purchases(order_headers, customers, "order_status").withColumns(_month_cols()) \
        .groupBy("year", "month", "order_status") \
        .agg(F.count_distinct("order_id").alias("orders")) \
        .orderBy("year", "month", "order_status")


ORDER_STATUS_FUNNEL_SQL = f"""
WITH {VALID_ORDERS_SQL}
SELECT CAST(year(purchase_ts) AS INT) AS year, CAST(month(purchase_ts) AS INT) AS month,
       order_status, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM valid_orders GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def delivery_performance_by_month(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders per purchase month: how many were late and mean delivery days."""
    delivered = valid_deliveries(order_headers, customers)
    seconds = F.timestamp_diff("SECOND", F.col("purchase_ts"), F.col("delivered_ts"))
    return delivered.withColumns(_month_cols()).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("delivered_ts") > F.col("estimate_ts")).alias("late_orders"),
        (F.avg(seconds.cast("double")) / F.lit(86400.0)).alias("avg_delivery_days"),
    ).select(
        "year", "month", "delivered_orders", "late_orders",
        (F.col("late_orders") / F.col("delivered_orders")).cast("double").alias("late_share"),
        "avg_delivery_days",
    ).orderBy("year", "month")


DELIVERY_PERFORMANCE_BY_MONTH_SQL = f"""
WITH {VALID_ORDERS_SQL}
SELECT CAST(year(purchase_ts) AS INT) AS year, CAST(month(purchase_ts) AS INT) AS month,
       CAST(count(*) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE delivered_ts > estimate_ts) AS BIGINT) AS late_orders,
       CAST(count(*) FILTER (WHERE delivered_ts > estimate_ts) AS DOUBLE) / count(*) AS late_share,
       avg(CAST(epoch(delivered_ts) - epoch(purchase_ts) AS DOUBLE)) / 86400.0 AS avg_delivery_days
FROM valid_orders
WHERE order_status = 'delivered' AND delivered_ts IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def payment_installments_by_type(order_payments: DataFrame, order_headers: DataFrame,
                                 customers: DataFrame) -> DataFrame:
    """Installment use per payment method over the payments of valid orders.

    Per method: payments, paid value, mean and largest installment count, and
    the share of payments (and of value) spread over more than one
    installment.  Payments with no installment count are counted but left out
    of the installment figures.
    """
    orders = valid_purchases(order_headers, customers).select("order_id")
    paid = counted_payments(order_payments, orders, "payment_type", "payment_installments")
    spread = F.col("payment_installments") > 1
    by_type = paid.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").cast("decimal(28,2)").alias("value"),
        F.avg("payment_installments").alias("avg_installments"),
        F.max("payment_installments").alias("max_installments"),
        F.count("payment_installments").alias("_known"),
        F.count_if(spread).alias("_spread"),
        F.sum(F.when(spread, F.col("payment_value"))).alias("_spread_value"))
    return by_type.select(
        "payment_type", "payments", "value", "avg_installments", "max_installments",
        F.try_divide(F.col("_spread").cast("double"), F.col("_known").cast("double"))
        .alias("multi_installment_share"),
        F.try_divide(F.coalesce(F.col("_spread_value"), F.lit(0)).cast("double"),
                     F.col("value").cast("double")).alias("multi_installment_value_share")
    ).orderBy(F.col("payment_type").asc_nulls_first())


PAYMENT_INSTALLMENTS_BY_TYPE_SQL = f"""
WITH {VALID_ORDERS_SQL},
p AS (SELECT p.* FROM (SELECT DISTINCT * FROM order_payments) p
      JOIN valid_orders v ON v.order_id = p.order_id)
SELECT payment_type, CAST(count(*) AS BIGINT) AS payments,
       CAST(sum(payment_value) AS DECIMAL(28,2)) AS value,
       avg(CAST(payment_installments AS DOUBLE)) AS avg_installments,
       max(payment_installments) AS max_installments,
       CASE WHEN count(payment_installments) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE payment_installments > 1) AS DOUBLE)
                 / count(payment_installments) END AS multi_installment_share,
       CASE WHEN sum(payment_value) = 0 OR sum(payment_value) IS NULL THEN NULL
            ELSE CAST(coalesce(sum(payment_value) FILTER (WHERE payment_installments > 1), 0)
                      AS DOUBLE) / CAST(sum(payment_value) AS DOUBLE) END
           AS multi_installment_value_share
FROM p GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def late_delivery_review_impact(order_headers: DataFrame, customers: DataFrame,
                                order_reviews: DataFrame) -> DataFrame:
    """Per purchase month: review scores of on-time against late delivered orders.

    Covers delivered valid orders with at least one scored review; each
    distinct review row counts once per valid order row.  Reviews are summed
    per order before the join, so an order with many reviews is one row by
    then.  ``score_gap`` is the on-time mean minus the late mean.
    """
    delivered = valid_deliveries(order_headers, customers).select(
        "order_id", F.year("purchase_ts").alias("year"), F.month("purchase_ts").alias("month"),
        (F.col("delivered_ts") > F.col("estimate_ts")).alias("_late"))
    scores = distinct_reviews(order_reviews).where(F.col("review_score").isNotNull()) \
        .groupBy("order_id").agg(F.sum("review_score").alias("_s"),
                                 F.count(F.lit(1)).alias("_n"))
    late, on_time = F.col("_late"), ~F.col("_late")
    per_month = delivered.join(scores, "order_id").groupBy("year", "month").agg(
        F.count_if(on_time).alias("on_time_orders"),
        F.sum(F.when(on_time, F.col("_s"))).alias("_on_s"),
        F.sum(F.when(on_time, F.col("_n"))).alias("_on_n"),
        F.count_if(late).alias("late_orders"),
        F.sum(F.when(late, F.col("_s"))).alias("_late_s"),
        F.sum(F.when(late, F.col("_n"))).alias("_late_n"))
    on_avg = F.try_divide(F.col("_on_s").cast("double"), F.col("_on_n").cast("double"))
    late_avg = F.try_divide(F.col("_late_s").cast("double"), F.col("_late_n").cast("double"))
    return per_month.select(
        "year", "month", "on_time_orders", on_avg.alias("on_time_avg_score"),
        "late_orders", late_avg.alias("late_avg_score"),
        (on_avg - late_avg).alias("score_gap")).orderBy("year", "month")


LATE_DELIVERY_REVIEW_IMPACT_SQL = f"""
WITH {VALID_ORDERS_SQL},
d AS (
    SELECT order_id, CAST(year(purchase_ts) AS INT) AS year, CAST(month(purchase_ts) AS INT) AS month,
           delivered_ts > estimate_ts AS late
    FROM valid_orders WHERE order_status = 'delivered' AND delivered_ts IS NOT NULL
),
r AS (SELECT * FROM (SELECT DISTINCT * FROM order_reviews) WHERE review_score IS NOT NULL),
-- rn tells apart valid rows of one order that agree on month and lateness.
x AS (
    SELECT year, month,
           count(DISTINCT rowid_o) FILTER (WHERE NOT late) AS on_time_orders,
           avg(CAST(review_score AS DOUBLE)) FILTER (WHERE NOT late) AS on_time_avg_score,
           count(DISTINCT rowid_o) FILTER (WHERE late) AS late_orders,
           avg(CAST(review_score AS DOUBLE)) FILTER (WHERE late) AS late_avg_score
    FROM (SELECT d.*, d.order_id || '|' || d.rn AS rowid_o, r.review_score
          FROM (SELECT *, row_number() OVER () AS rn FROM d) d JOIN r ON r.order_id = d.order_id)
    GROUP BY 1, 2
)
SELECT year, month, CAST(on_time_orders AS BIGINT) AS on_time_orders, on_time_avg_score,
       CAST(late_orders AS BIGINT) AS late_orders, late_avg_score,
       on_time_avg_score - late_avg_score AS score_gap
FROM x ORDER BY 1, 2
"""
