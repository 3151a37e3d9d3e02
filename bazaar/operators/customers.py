"""Retention, cohorts and customer value.

Two notions of "customer" appear:

* an **account** is an exact ``customer_id`` text (the unit of the retention
  rate and its summary);
* a **person** is a ``customer_unique_id``; an order belongs to every
  distinct person linked to its account in the customers feed.

Per-customer work is aggregated before anything is joined back: month sets
are reduced to ``min < max`` or distinct (customer, month) pairs with
map-side partial aggregation, so one account holding a large share of orders
never lands whole in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.ranking import ntile_of, with_global_position
from bazaar.functions.timestamps import parse_feed_timestamp
from bazaar.operators.orders import (PERSON_ORDERS_SQL, VALID_ORDERS_SQL, account_months,
                                     payment_lines, person_purchases)

DEFAULT_AS_OF = "2025-01-01 00:00:00"


def _month_index(ts: str = "purchase_ts") -> Column:
    """Months since year 0: one value per (year, month) pair."""
    return F.year(ts) * 12 + F.month(ts) - 1


def _as_of(as_of: str) -> Column:
    return parse_feed_timestamp(F.lit(as_of))


def customer_month_counts(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct purchase months per account with a valid order."""
    return account_months(order_headers, customers, _month_index()) \
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("month_count"))


CUSTOMER_MONTH_COUNTS_SQL = f"""
WITH {VALID_ORDERS_SQL}
SELECT customer_id,
       CAST(count(DISTINCT (year(purchase_ts), month(purchase_ts))) AS BIGINT) AS month_count
FROM valid_orders GROUP BY customer_id
"""


def _repeat_flags(orders: DataFrame, unit: str) -> DataFrame:
    """One row per unit: whether its purchases span more than one month."""
    return orders.groupBy(unit).agg(
        (F.min(_month_index()) < F.max(_month_index())).alias("repeat"))


def _repeat_accounts(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    months = account_months(order_headers, customers, _month_index())
    return months.groupBy("customer_id").agg((F.count(F.lit(1)) > 1).alias("repeat"))


def retention_rate(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of ordering accounts that bought in more than one calendar month."""
    flags = _repeat_accounts(order_headers, customers)
    return flags.agg(
        F.try_divide(F.count_if("repeat").cast("double"), F.count(F.lit(1)).cast("double"))
        .alias("retention_rate"))


RETENTION_RATE_SQL = f"""
WITH {VALID_ORDERS_SQL},
counts AS (
    SELECT customer_id, count(DISTINCT (year(purchase_ts), month(purchase_ts))) AS month_count
    FROM valid_orders GROUP BY customer_id
)
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE month_count > 1) AS DOUBLE) / count(*) END
       AS retention_rate
FROM counts
"""


def _percent_half_up(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to 2 decimals, exactly; NULL if whole is 0."""
    hundredths = F.floor((part * 20000 + whole) / (whole * 2))
    return F.when(whole > 0, (hundredths.cast("decimal(20,0)") / F.lit(100))
                  .cast("decimal(5,2)"))


def retention_summary(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Ordering accounts, repeat accounts and the repeat share as a percentage."""
    flags = _repeat_accounts(order_headers, customers)
    counts = flags.agg(F.count(F.lit(1)).alias("total_customers"),
                       F.count_if("repeat").alias("repeat_customers"))
    return counts.withColumn(
        "retention_pct", _percent_half_up(F.col("repeat_customers"), F.col("total_customers")))


RETENTION_SUMMARY_SQL = f"""
WITH {VALID_ORDERS_SQL},
counts AS (
    SELECT customer_id, count(DISTINCT (year(purchase_ts), month(purchase_ts))) AS month_count
    FROM valid_orders GROUP BY customer_id
),
totals AS (
    SELECT CAST(count(*) AS BIGINT) AS t, CAST(count(*) FILTER (WHERE month_count > 1) AS BIGINT) AS r
    FROM counts
)
SELECT t AS total_customers, r AS repeat_customers,
       CASE WHEN t = 0 THEN NULL
            ELSE CAST(((20000 * r + t) // (2 * t)) * 0.01 AS DECIMAL(5,2)) END
       AS retention_pct
FROM totals
"""


def retention_by_person(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Retention counted per person (customer_unique_id) instead of per account."""
    flags = _repeat_flags(person_purchases(order_headers, customers), "customer_unique_id")
    return flags.agg(F.count(F.lit(1)).alias("total_persons"),
                     F.count_if("repeat").alias("repeat_persons")) \
        .withColumn("retention_rate",
                    F.try_divide(F.col("repeat_persons").cast("double"),
                                 F.col("total_persons").cast("double")))


RETENTION_BY_PERSON_SQL = f"""
WITH {PERSON_ORDERS_SQL},
counts AS (
    SELECT customer_unique_id,
           count(DISTINCT (year(purchase_ts), month(purchase_ts))) AS month_count
    FROM person_orders GROUP BY customer_unique_id
)
SELECT CAST(count(*) AS BIGINT) AS total_persons,
       CAST(count(*) FILTER (WHERE month_count > 1) AS BIGINT) AS repeat_persons,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE month_count > 1) AS DOUBLE) / count(*) END
       AS retention_rate
FROM counts
"""


def cohort_retention(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Active persons per first-purchase month (cohort) and months since it."""
    person_months = person_purchases(order_headers, customers) \
        .select("customer_unique_id", _month_index().alias("m")).distinct()
    # A person's window holds at most one row per calendar month.
    cohorts = person_months.withColumn(
        "cohort", F.min("m").over(Window.partitionBy("customer_unique_id")))
    grid = cohorts.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("month_offset")) \
        .agg(F.count(F.lit(1)).alias("persons"))
    size = F.sum(F.when(F.col("month_offset") == 0, F.col("persons"))) \
        .over(Window.partitionBy("cohort"))
    return grid.select(
        F.make_date((F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"),
                    F.lit(1)).alias("cohort_month"),
        F.col("month_offset").cast("int").alias("month_offset"),
        "persons",
        size.cast("long").alias("cohort_size"),
    ).orderBy("cohort_month", "month_offset")


COHORT_RETENTION_SQL = f"""
WITH {PERSON_ORDERS_SQL},
pm AS (
    SELECT DISTINCT customer_unique_id, year(purchase_ts) * 12 + month(purchase_ts) - 1 AS m
    FROM person_orders
),
c AS (SELECT customer_unique_id, min(m) AS cohort FROM pm GROUP BY 1),
g AS (
    SELECT c.cohort, pm.m - c.cohort AS month_offset, count(*) AS persons
    FROM pm JOIN c USING (customer_unique_id) GROUP BY 1, 2
),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT make_date(CAST(g.cohort // 12 AS INT), CAST(g.cohort % 12 + 1 AS INT), 1) AS cohort_month,
       CAST(g.month_offset AS INT) AS month_offset, CAST(g.persons AS BIGINT) AS persons,
       CAST(s.cohort_size AS BIGINT) AS cohort_size
FROM g JOIN s USING (cohort) ORDER BY 1, 2
"""


def _person_value(order_payments: DataFrame, order_headers: DataFrame,
                  customers: DataFrame) -> DataFrame:
    """Per person: distinct orders, paid value, first and last valid purchase."""
    per_order = person_purchases(order_headers, customers) \
        .groupBy("customer_unique_id", "order_id") \
        .agg(F.min("purchase_ts").alias("first_ts"), F.max("purchase_ts").alias("last_ts"))
    # Pre-aggregate payments to one row per order before joining persons.
    paid = payment_lines(order_payments).groupBy("order_id") \
        .agg(F.sum("payment_value").alias("paid"))
    return per_order.join(paid, "order_id", "left") \
        .groupBy("customer_unique_id").agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
            F.min("first_ts").alias("first_purchase"),
            F.max("last_ts").alias("last_purchase"))


def customer_lifetime_value(order_payments: DataFrame, order_headers: DataFrame,
                            customers: DataFrame) -> DataFrame:
    """Lifetime orders, paid value and first and last purchase of each person."""
    return _person_value(order_payments, order_headers, customers).select(
        "customer_unique_id", "orders", "revenue", "first_purchase", "last_purchase")


_PERSON_VALUE_SQL = f"""
WITH {PERSON_ORDERS_SQL},
po AS (
    SELECT customer_unique_id, order_id, min(purchase_ts) AS first_ts, max(purchase_ts) AS last_ts
    FROM person_orders GROUP BY 1, 2
),
paid AS (SELECT order_id, sum(payment_value) AS paid
         FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
pv AS (
    SELECT po.customer_unique_id, CAST(count(*) AS BIGINT) AS orders,
           CAST(coalesce(sum(paid.paid), 0) AS DECIMAL(28,2)) AS revenue,
           min(first_ts) AS first_purchase, max(last_ts) AS last_purchase
    FROM po LEFT JOIN paid USING (order_id) GROUP BY 1
)"""

CUSTOMER_LIFETIME_VALUE_SQL = _PERSON_VALUE_SQL + """
SELECT customer_unique_id, orders, revenue, first_purchase, last_purchase FROM pv
"""


def churn_flags_at_date(order_headers: DataFrame, customers: DataFrame,
                        as_of: str = DEFAULT_AS_OF, gap_days: int = 180) -> DataFrame:
    """Days since each person's last purchase before ``as_of``, and whether that exceeds ``gap_days``."""
    cutoff = _as_of(as_of)
    last = person_purchases(order_headers, customers).where(F.col("purchase_ts") < cutoff) \
        .groupBy("customer_unique_id").agg(F.max("purchase_ts").alias("last_purchase"))
    days = F.floor(F.timestamp_diff("SECOND", F.col("last_purchase"), cutoff) / 86400).cast("int")
    return last.withColumn("days_since_last", days) \
        .withColumn("churned", F.col("days_since_last") > F.lit(gap_days))


CHURN_FLAGS_AT_DATE_SQL = f"""
WITH {PERSON_ORDERS_SQL},
last AS (
    SELECT customer_unique_id, max(purchase_ts) AS last_purchase FROM person_orders
    WHERE purchase_ts < TIMESTAMP '{DEFAULT_AS_OF}' GROUP BY 1
)
SELECT customer_unique_id, last_purchase,
       CAST(floor((epoch(TIMESTAMP '{DEFAULT_AS_OF}') - epoch(last_purchase)) / 86400) AS INT)
           AS days_since_last,
       floor((epoch(TIMESTAMP '{DEFAULT_AS_OF}') - epoch(last_purchase)) / 86400) > 180 AS churned
FROM last
"""


def customer_rfm_scores(order_payments: DataFrame, order_headers: DataFrame,
                        customers: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per person, each scored 1-5 by rank."""
    cutoff = _as_of(as_of)
    pv = _person_value(order_payments, order_headers, customers).select(
        "customer_unique_id",
        F.floor(F.timestamp_diff("SECOND", F.col("last_purchase"), cutoff) / 86400)
        .cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("revenue").alias("monetary"))
    pid = F.col("customer_unique_id").asc()
    # Every ordering carries the positions found before it, so nothing is joined back.
    pv = with_global_position(pv, [F.col("recency_days").desc(), pid], "_r", total="_n")
    pv = with_global_position(pv, [F.col("frequency").asc(), pid], "_f")
    pv = with_global_position(pv, [F.col("monetary").asc(), pid], "_m")
    n = F.col("_n")
    return pv.select(
        "customer_unique_id", "recency_days", "frequency", "monetary",
        ntile_of(F.col("_r"), n, 5).alias("r_score"),
        ntile_of(F.col("_f"), n, 5).alias("f_score"),
        ntile_of(F.col("_m"), n, 5).alias("m_score"))


CUSTOMER_RFM_SCORES_SQL = _PERSON_VALUE_SQL + f"""
, rfm AS (
    SELECT customer_unique_id,
           CAST(floor((epoch(TIMESTAMP '{DEFAULT_AS_OF}') - epoch(last_purchase)) / 86400) AS INT)
               AS recency_days,
           orders AS frequency, revenue AS monetary
    FROM pv
)
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_unique_id) AS INT) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_unique_id) AS INT) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_unique_id) AS INT) AS m_score
FROM rfm
"""


def previous_in_sequence(events: DataFrame, group: str, ts: str, tie: str) -> DataFrame:
    """Add ``prev_<tie>`` and ``prev_<ts>``: the preceding event of the same group.

    Events are ordered by ``ts`` then ``tie``.  Work is split by (group, hour):
    predecessors inside an hour come from a window over that hour; the first
    event of an hour takes the last event of the group's previous active hour,
    found with a window over one row per active hour.  No group, however
    large, is sorted in a single task.
    """
    hour = F.date_trunc("hour", F.col(ts))
    ev = events.withColumn("_hour", hour)
    in_hour = Window.partitionBy(group, "_hour").orderBy(ts, tie)
    ev = ev.withColumn("_prev", F.lag(F.struct(F.col(ts).alias("t"), F.col(tie).alias("k")))
                       .over(in_hour))
    hours = ev.groupBy(group, "_hour").agg(
        F.max(F.struct(F.col(ts).alias("t"), F.col(tie).alias("k"))).alias("_last"))
    hours = hours.withColumn(
        "_prev_hour_last",
        F.lag("_last").over(Window.partitionBy(group).orderBy("_hour"))).drop("_last")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_hour_last"))
    return ev.join(hours, [group, "_hour"], "inner").select(
        *events.columns,
        prev.getField("k").alias(f"prev_{tie}"),
        prev.getField("t").alias(f"prev_{ts}"))


def repeat_purchase_intervals(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Each repeat purchase of a person with the preceding order and days since it."""
    purchases = person_purchases(order_headers, customers) \
        .select("customer_unique_id", "order_id", "purchase_ts").distinct()
    chained = previous_in_sequence(purchases, "customer_unique_id", "purchase_ts", "order_id")
    return chained.where(F.col("prev_order_id").isNotNull()).select(
        "customer_unique_id", "order_id",
        F.col("prev_order_id").alias("previous_order_id"),
        (F.timestamp_diff("SECOND", F.col("prev_purchase_ts"), F.col("purchase_ts"))
         .cast("double") / F.lit(86400.0)).alias("days_since_previous"))


REPEAT_PURCHASE_INTERVALS_SQL = f"""
WITH {PERSON_ORDERS_SQL},
p AS (SELECT DISTINCT customer_unique_id, order_id, purchase_ts FROM person_orders),
l AS (
    SELECT customer_unique_id, order_id, purchase_ts,
           lag(order_id) OVER w AS previous_order_id, lag(purchase_ts) OVER w AS prev_ts
    FROM p WINDOW w AS (PARTITION BY customer_unique_id ORDER BY purchase_ts, order_id)
)
SELECT customer_unique_id, order_id, previous_order_id,
       CAST(epoch(purchase_ts) - epoch(prev_ts) AS DOUBLE) / 86400.0 AS days_since_previous
FROM l WHERE previous_order_id IS NOT NULL
"""


def cohort_revenue(order_payments: DataFrame, order_headers: DataFrame,
                   customers: DataFrame) -> DataFrame:
    """Paid value per first-purchase cohort and months since it.

    A person's cohort is the month of its earliest valid purchase; each of
    its orders falls in the month of its earliest valid purchase time.
    Payments are summed per order before meeting persons, and each order's
    payments count once per person it belongs to.
    """
    per_order = person_purchases(order_headers, customers) \
        .groupBy("customer_unique_id", "order_id") \
        .agg(F.min("purchase_ts").alias("ts")) \
        .withColumn("m", _month_index("ts"))
    per_order = per_order.withColumn(
        "cohort", F.min("m").over(Window.partitionBy("customer_unique_id")))
    paid = payment_lines(order_payments).groupBy("order_id") \
        .agg(F.sum("payment_value").alias("paid"))
    grid = per_order.join(paid, "order_id").groupBy(
        "cohort", (F.col("m") - F.col("cohort")).alias("month_offset")).agg(
        F.count_distinct("customer_unique_id").alias("persons"),
        F.sum("paid").cast("decimal(28,2)").alias("revenue"))
    return grid.select(
        F.make_date((F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"),
                    F.lit(1)).alias("cohort_month"),
        F.col("month_offset").cast("int").alias("month_offset"), "persons", "revenue") \
        .orderBy("cohort_month", "month_offset")


COHORT_REVENUE_SQL = f"""
WITH {PERSON_ORDERS_SQL},
po AS (
    SELECT customer_unique_id, order_id, min(purchase_ts) AS ts FROM person_orders GROUP BY 1, 2
),
pm AS (
    SELECT *, year(ts) * 12 + month(ts) - 1 AS m,
           min(year(ts) * 12 + month(ts) - 1) OVER (PARTITION BY customer_unique_id) AS cohort
    FROM po
),
paid AS (SELECT order_id, sum(payment_value) AS paid
         FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1)
SELECT make_date(CAST(cohort // 12 AS INT), CAST(cohort % 12 + 1 AS INT), 1) AS cohort_month,
       CAST(m - cohort AS INT) AS month_offset,
       CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS persons,
       CAST(sum(paid) AS DECIMAL(28,2)) AS revenue
FROM pm JOIN paid USING (order_id)
GROUP BY cohort, m - cohort ORDER BY 1, 2
"""


def cohort_retention_by_state(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Cohort retention split by the customer state of each person's first order.

    A person's state is that of the account behind their earliest valid
    order; ties (same instant, or an account listed with several states) go
    to the smallest state text, a missing state first.  The first order is
    found by a grouped minimum over (purchase time, state) after reducing
    each (person, account) pair to its earliest purchase, so a person with
    very many orders is combined map-side, never sorted in one window.
    """
    po = person_purchases(order_headers, customers)
    earliest = po.groupBy("customer_unique_id", "customer_id") \
        .agg(F.min("purchase_ts").alias("_ts"))
    states = customers.select("customer_id", "customer_state") \
        .where(F.col("customer_id").isNotNull()).distinct()
    first = earliest.join(states, "customer_id").groupBy("customer_unique_id").agg(
        F.min(F.struct(F.col("_ts"), F.col("customer_state"))).alias("_first"))
    first = first.select("customer_unique_id",
                         F.col("_first.customer_state").alias("customer_state"),
                         _month_index("_first._ts").alias("cohort"))
    person_months = po.select("customer_unique_id", _month_index().alias("m")).distinct()
    grid = person_months.join(first, "customer_unique_id") \
        .groupBy("customer_state", "cohort", (F.col("m") - F.col("cohort")).alias("month_offset")) \
        .agg(F.count(F.lit(1)).alias("persons"))
    # One row per (state, cohort, offset): bounded by states times the calendar.
    size = F.sum(F.when(F.col("month_offset") == 0, F.col("persons"))) \
        .over(Window.partitionBy("customer_state", "cohort"))
    return grid.select(
        "customer_state",
        F.make_date((F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"),
                    F.lit(1)).alias("cohort_month"),
        F.col("month_offset").cast("int").alias("month_offset"),
        "persons",
        size.cast("long").alias("cohort_size"),
    ).orderBy(F.col("customer_state").asc_nulls_first(), "cohort_month", "month_offset")


COHORT_RETENTION_BY_STATE_SQL = f"""
WITH {PERSON_ORDERS_SQL},
st AS (SELECT DISTINCT customer_id, customer_state FROM customers WHERE customer_id IS NOT NULL),
ranked AS (
    SELECT po.customer_unique_id, st.customer_state, po.purchase_ts,
           row_number() OVER (PARTITION BY po.customer_unique_id
                              ORDER BY po.purchase_ts, st.customer_state NULLS FIRST) AS rn
    FROM person_orders po JOIN st ON st.customer_id = po.customer_id
),
f AS (SELECT customer_unique_id, customer_state,
             year(purchase_ts) * 12 + month(purchase_ts) - 1 AS cohort
      FROM ranked WHERE rn = 1),
pm AS (
    SELECT DISTINCT customer_unique_id, year(purchase_ts) * 12 + month(purchase_ts) - 1 AS m
    FROM person_orders
),
g AS (
    SELECT f.customer_state, f.cohort, pm.m - f.cohort AS month_offset, count(*) AS persons
    FROM pm JOIN f USING (customer_unique_id) GROUP BY 1, 2, 3
),
s AS (SELECT customer_state, cohort, count(*) AS cohort_size FROM f GROUP BY 1, 2)
SELECT g.customer_state,
       make_date(CAST(g.cohort // 12 AS INT), CAST(g.cohort % 12 + 1 AS INT), 1) AS cohort_month,
       CAST(g.month_offset AS INT) AS month_offset, CAST(g.persons AS BIGINT) AS persons,
       CAST(s.cohort_size AS BIGINT) AS cohort_size
FROM g JOIN s ON s.cohort = g.cohort AND s.customer_state IS NOT DISTINCT FROM g.customer_state
ORDER BY 1 NULLS FIRST, 2, 3
"""
