"""Dated address records of customer accounts and sellers, and revenue by where buyers lived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.timestamps import duckdb_timestamp, parse_feed_timestamp
from bazaar.operators.orders import VALID_ORDERS_SQL, counted_payments, valid_purchases

ADDRESS = ("zip_code_prefix", "city", "state")


def dated_addresses(changes: DataFrame, entity: str) -> DataFrame:
    """The change records of one kind of entity in common columns.

    ``valid_from`` is null unless ``changed_at`` is exactly ``yyyy-MM-dd HH:mm:ss``
    naming a real moment.
    """
    time = F.when(F.length("changed_at") == 19, parse_feed_timestamp("changed_at"))
    return changes.select(
        F.lit(entity).alias("entity"), F.col(f"{entity}_id").alias("id"),
        F.col(f"{entity}_zip_code_prefix").alias("zip_code_prefix"), F.col(f"{entity}_city").alias("city"),
        F.col(f"{entity}_state").alias("state"), "changed_at", time.alias("valid_from"))


def address_versions(records: DataFrame) -> DataFrame:
    """One row per address that an entity had, with its validity range.

    A record starts a version if it is the entity's first, or differs from the
    record before it.  ``valid_to`` is exclusive, and null for the last version.
    Versions are records themselves, so a saved history plus a later batch gives
    the history of both.  An entity has few records, so a window per entity is small.
    """
    by_time = Window.partitionBy("entity", "id").orderBy("valid_from")
    address = F.struct(*ADDRESS)
    dated = records.where(F.col("valid_from").isNotNull()).select("entity", "id", *ADDRESS, "valid_from").distinct()
    changed = dated.withColumn("_before", F.lag(address).over(by_time)) \
        .where(F.col("_before").isNull() | ~address.eqNullSafe(F.col("_before"))).drop("_before")
    return changed.select("entity", "id", F.row_number().over(by_time).alias("version"), *ADDRESS, "valid_from",
                          F.lead("valid_from").over(by_time).alias("valid_to"))


def revenue_by_state_restated(order_payments: DataFrame, order_headers: DataFrame, customers: DataFrame,
                              customer_changes: DataFrame) -> DataFrame:
    """Yearly revenue by the buyers' state at the purchase, beside the same by their state now.

    The state is null if no address was recorded by then, or it holds no state.
    """
    versions = address_versions(dated_addresses(customer_changes, "customer")).select(
        F.col("id").alias("customer_id"), "state", "valid_from", "valid_to")
    orders = valid_purchases(order_headers, customers)
    then = versions.withColumnRenamed("state", "state_then")
    now = versions.where(F.col("valid_to").isNull()).select("customer_id", F.col("state").alias("state_now"))
    during = (F.col("purchase_ts") >= F.col("valid_from")) \
        & (F.col("valid_to").isNull() | (F.col("purchase_ts") < F.col("valid_to")))
    placed = orders.join(now, "customer_id", "left").alias("o").join(
        then.alias("v"), (F.col("o.customer_id") == F.col("v.customer_id")) & during, "left") \
        .select("order_id", F.year("purchase_ts").alias("year"), "state_then", "state_now")
    by_both = counted_payments(order_payments, placed).groupBy("year", "state_then", "state_now") \
        .agg(F.sum("payment_value").alias("value"))
    none = F.lit(0).cast("decimal(18,2)")
    sides = F.inline(F.array(
        F.struct(F.col("state_then").alias("state"), F.col("value").alias("then"), none.alias("now")),
        F.struct(F.col("state_now").alias("state"), none.alias("then"), F.col("value").alias("now"))))
    return by_both.select("year", sides).groupBy("year", "state").agg(
        F.sum("then").cast("decimal(28,2)").alias("revenue_then"),
        F.sum("now").cast("decimal(28,2)").alias("revenue_now"))


REVENUE_BY_STATE_RESTATED_SQL = f"""
WITH {VALID_ORDERS_SQL},
changes AS (
    SELECT DISTINCT customer_id, customer_state AS state, {duckdb_timestamp('changed_at')} AS at
    FROM customer_changes WHERE length(changed_at) = 19 AND {duckdb_timestamp('changed_at')} IS NOT NULL
),
paid AS (
    SELECT year(v.purchase_ts) AS year, p.payment_value AS value,
           (SELECT arg_max(row(c.state), c.at) FROM changes c
            WHERE c.customer_id = v.customer_id AND c.at <= v.purchase_ts)[1] AS state_then,
           (SELECT arg_max(row(c.state), c.at) FROM changes c WHERE c.customer_id = v.customer_id)[1] AS state_now
    FROM (SELECT DISTINCT * FROM order_payments) p JOIN valid_orders v ON v.order_id = p.order_id
)
SELECT CAST(year AS INT) AS year, state, CAST(sum(a) AS DECIMAL(28,2)) AS revenue_then,
       CAST(sum(b) AS DECIMAL(28,2)) AS revenue_now
FROM (SELECT year, state_then AS state, value AS a, 0 AS b FROM paid
      UNION ALL SELECT year, state_now, 0, value FROM paid)
GROUP BY year, state
"""
