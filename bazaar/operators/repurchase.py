"""How long persons take to buy again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.timestamps import month_start
from bazaar.operators.orders import PERSON_ORDERS_SQL, person_purchases, valid_purchases


def repurchase_curve_by_cohort(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each first-purchase month's persons still waiting after so many days (product-limit estimate).

    A person waits from the first order to the second, in full days; one who
    hasn't returned counts as waiting up to the latest purchase of all, and is
    then no longer at risk.  One row per cohort and day on which someone returned.
    """
    orders = person_purchases(order_headers, customers).select("customer_unique_id", "order_id", "purchase_ts").distinct()
    first = orders.groupBy("customer_unique_id").agg(F.min(F.struct("purchase_ts", "order_id")).alias("first"))
    second = orders.join(first, "customer_unique_id").where(F.col("order_id") != F.col("first.order_id")) \
        .groupBy("customer_unique_id").agg(F.min("purchase_ts").alias("second_ts"))
    latest = valid_purchases(order_headers, customers).agg(F.max("purchase_ts")).scalar()
    first_ts = F.col("first.purchase_ts")
    seconds = F.timestamp_diff("SECOND", first_ts, F.coalesce("second_ts", latest))
    waits = first.join(second, "customer_unique_id", "left").select(
        month_start(first_ts).alias("cohort_month"), F.floor(seconds / 86400).cast("int").alias("day"),
        F.col("second_ts").isNotNull().alias("back"))
    days = waits.groupBy("cohort_month", "day").agg(F.count("*").alias("ended"), F.count_if("back").alias("returned"))
    # A cohort has one row per day here, whatever its size.
    cohort = Window.partitionBy("cohort_month")
    return days.withColumn("at_risk", F.sum("ended").over(cohort.orderBy(F.desc("day")))).withColumn(
        "waiting_share", F.product(1 - F.col("returned") / F.col("at_risk")).over(cohort.orderBy("day"))).where(
        "returned > 0").select("cohort_month", "day", "at_risk", "returned", "waiting_share")


REPURCHASE_CURVE_BY_COHORT_SQL = f"""
WITH {PERSON_ORDERS_SQL},
numbered AS (
    SELECT customer_unique_id, purchase_ts,
           row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchase_ts, order_id) AS n
    FROM (SELECT DISTINCT customer_unique_id, order_id, purchase_ts FROM person_orders)
), waits AS (
    SELECT CAST(date_trunc('month', a.purchase_ts) AS DATE) AS cohort_month, b.purchase_ts IS NOT NULL AS back,
           CAST(floor((epoch(coalesce(b.purchase_ts, (SELECT max(purchase_ts) FROM valid_orders))) - epoch(a.purchase_ts)) / 86400)
                AS INT) AS day
    FROM numbered a LEFT JOIN numbered b ON b.customer_unique_id = a.customer_unique_id AND b.n = 2 WHERE a.n = 1
), returns AS (
    SELECT cohort_month, day, count(*) AS returned,
           (SELECT count(*) FROM waits w WHERE w.cohort_month = r.cohort_month AND w.day >= r.day) AS at_risk
    FROM waits r WHERE back GROUP BY cohort_month, day
)
SELECT cohort_month, day, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY cohort_month ORDER BY day) AS waiting_share
FROM returns
"""
