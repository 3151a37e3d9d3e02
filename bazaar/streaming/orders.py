"""Structured Streaming jobs over the order and payment feeds.

A feed is read as a file stream (``readStream`` with the declared schema),
so new files appended to a feed's folder are picked up batch by batch.
Each job processes everything available and stops (``availableNow``);
scheduling it again resumes from its checkpoint, which is how it runs
continuously.
Every query keeps its progress and state in a checkpoint folder under the
session's ``spark.checkpoint.dir``; stopping and restarting with the same
``state_dir`` resumes where it left off.  Results count every row however
late it arrives, so no watermark ever drops data:

* sinks are Parquet file sinks (exactly-once through their commit log), or
  an append-only log of updated rows written from ``foreachBatch`` and read
  back as "latest version per key" -- re-running a batch after a failure only
  appends identical rows, which the read-back ignores;
* where exactness under unbounded lateness would need state that can never
  be released (sessions that late rows can merge), the stream ingests the
  cleaned events and the final grouping runs as a batch job over the sink.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions.timestamps import duckdb_timestamp, parse_feed_timestamp
from bazaar.operators.orders import VALID_ORDERS_SQL
from bazaar.schemas import FEED_SCHEMAS
from bazaar.session import shared_root
from bazaar.streaming.sessions import gap_sessions


def stream_feed(spark: SparkSession, feeds_dir: str, feed: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed read as a file stream with its declared schema.

    The feed may be one Parquet file or a folder of them; the glob matches
    exactly ``<feed>.parquet``.
    """
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{feeds_dir.rstrip('/')}/{feed[:-1]}[{feed[-1]}].parquet")


def stream_state_dir(spark: SparkSession, job: str, feeds_dir: str) -> str:
    """The folder for the checkpoints and sinks of a job over one feed folder, the same in every run."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/streams/{job}/{sha256(feeds_dir.rstrip('/').encode()).hexdigest()[:16]}"


def _run(query) -> None:
    query.awaitTermination()


def _until_caught_up(writer):
    """Process everything available now, in as many batches as the source needs, then stop."""
    return writer.trigger(availableNow=True)


# --- orders into a deduplicated table ------------------------------------------

def _full_form(c: str):
    return F.when(F.length(c) == 19, parse_feed_timestamp(c))


def stream_orders_to_warehouse(spark: SparkSession, feeds_dir: str, state_dir: str | None = None) -> DataFrame:
    """Append each new distinct order-header row to an orders table; quarantine bad purchases.

    Rows whose purchase text is not a valid ``yyyy-MM-dd HH:mm:ss`` go to the
    quarantine sink.  Deduplication keeps every distinct row ever written in
    the streaming state (a row repeated days later is still recognised), and
    the file sink commits each batch exactly once.
    """
    folder = state_dir or stream_state_dir(spark, "orders_to_warehouse", feeds_dir)
    src = stream_feed(spark, feeds_dir, "order_headers")
    ok = _full_form("order_purchase_timestamp").isNotNull()
    good = src.where(ok).dropDuplicates()
    bad = src.where(~ok | F.col("order_purchase_timestamp").isNull()) \
        .withColumn("reason", F.lit("invalid purchase timestamp"))
    q_good = _until_caught_up(good.writeStream.format("parquet")
                              .option("checkpointLocation", f"{folder}/checkpoint/orders")).start(f"{folder}/orders")
    q_bad = _until_caught_up(bad.writeStream.format("parquet")
                             .option("checkpointLocation", f"{folder}/checkpoint/quarantine")).start(f"{folder}/quarantine")
    _run(q_good)
    _run(q_bad)
    return spark.read.schema(FEED_SCHEMAS["order_headers"]).parquet(f"{folder}/orders")


STREAM_ORDERS_TO_WAREHOUSE_SQL = """
SELECT DISTINCT * FROM order_headers
WHERE length(order_purchase_timestamp) = 19
  AND regexp_full_match(order_purchase_timestamp,
      '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""


# --- hourly order volume ------------------------------------------------------

def latest_per_key(updates: DataFrame, keys: list[str], version: str = "batch_id") -> DataFrame:
    """The newest row per key of an append-only update log (repeated batches are identical)."""
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return updates.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1) \
        .drop("_n", version)


def stream_hourly_order_volume(spark: SparkSession, feeds_dir: str, state_dir: str | None = None) -> DataFrame:
    """Distinct orders per purchase hour, updated as late rows arrive.

    The stream deduplicates (hour, order_id) pairs in its state and keeps a
    running count per hour; each batch's changed hours are appended to an
    update log, and the result is the latest count of every hour.
    """
    folder = state_dir or stream_state_dir(spark, "hourly_order_volume", feeds_dir)
    src = stream_feed(spark, feeds_dir, "order_headers")
    ts = parse_feed_timestamp("order_purchase_timestamp")
    pairs = src.select("order_id", F.date_trunc("hour", ts).alias("window_start")) \
        .where(F.col("window_start").isNotNull() & F.col("order_id").isNotNull()) \
        .dropDuplicates(["window_start", "order_id"])
    counts = pairs.groupBy("window_start").agg(F.count(F.lit(1)).alias("orders"))
    log = f"{folder}/updates"

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")) \
            .write.mode("append").parquet(log)

    q = _until_caught_up(counts.writeStream.outputMode("update")
                         .option("checkpointLocation", f"{folder}/checkpoint")
                         .foreachBatch(append_updates)).start()
    _run(q)
    latest = latest_per_key(spark.read.parquet(log), ["window_start"])
    return latest.select(
        F.col("window_start").cast("timestamp_ntz").alias("window_start"),
        F.timestamp_add("HOUR", F.lit(1), F.col("window_start").cast("timestamp_ntz"))
        .alias("window_end"),
        "orders")


STREAM_HOURLY_ORDER_VOLUME_SQL = f"""
WITH t AS (
    SELECT order_id, date_trunc('hour', {duckdb_timestamp('order_purchase_timestamp')}) AS h
    FROM order_headers
)
SELECT h AS window_start, h + INTERVAL 1 HOUR AS window_end,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM t WHERE h IS NOT NULL AND order_id IS NOT NULL GROUP BY h
"""


# --- daily revenue from two streams -------------------------------------------------

def _row_id(df: DataFrame) -> Column:
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)


def stream_daily_revenue(spark: SparkSession, feeds_dir: str, state_dir: str | None = None) -> DataFrame:
    """Revenue per purchase day, joining a payment stream to an order stream.

    The stream-stream inner join keeps both sides in state, so a payment
    that arrives before its order is matched when the order comes.  Matches
    are appended to a Parquet sink with the identities of the order row and
    the payment row; the day totals count each (order row, payment row) pair
    once, so re-sent rows never double count.
    """
    folder = state_dir or stream_state_dir(spark, "daily_revenue", feeds_dir)
    customers = spark.read.parquet(f"{feeds_dir.rstrip('/')}/customers.parquet") \
        .select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    orders = stream_feed(spark, feeds_dir, "order_headers")
    orders = orders.withColumn("_order_row", _row_id(orders)).withColumns({
        "_p": parse_feed_timestamp("order_purchase_timestamp"),
        "_a": parse_feed_timestamp("order_approved_at"),
        "_e": parse_feed_timestamp("order_estimated_delivery_date"),
    }).where(F.col("_p").isNotNull() & F.col("_a").isNotNull() & F.col("_e").isNotNull()) \
        .join(customers, "customer_id", "left_semi") \
        .select("order_id", "_order_row", F.to_date("_p").alias("purchase_date"))
    payments = stream_feed(spark, feeds_dir, "order_payments")
    payments = payments.select("order_id", "payment_value", _row_id(payments).alias("_pay_row"))
    matched = orders.join(payments, "order_id", "inner")
    q = _until_caught_up(matched.writeStream.format("parquet")
                         .option("checkpointLocation", f"{folder}/checkpoint")).start(f"{folder}/matches")
    _run(q)
    m = spark.read.parquet(f"{folder}/matches").dropDuplicates(["_order_row", "_pay_row"])
    return m.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").cast("decimal(28,2)").alias("revenue"))


STREAM_DAILY_REVENUE_SQL = f"""
WITH {VALID_ORDERS_SQL}
SELECT CAST(v.purchase_ts AS DATE) AS purchase_date, CAST(count(*) AS BIGINT) AS payments,
       CAST(sum(p.payment_value) AS DECIMAL(28,2)) AS revenue
FROM (SELECT DISTINCT * FROM order_payments) p JOIN valid_orders v ON v.order_id = p.order_id
GROUP BY 1
"""


# --- buying sessions ---------------------------------------------------------------

SESSION_GAP_SECONDS = 24 * 3600


def stream_customer_order_sessions(spark: SparkSession, feeds_dir: str,
                                   state_dir: str | None = None) -> DataFrame:
    """Buying sessions per customer: a purchase 24 hours or more after the previous one starts a new session.

    The stream ingests (customer, order, purchase time) events into a
    Parquet sink exactly once; sessions are then cut over the whole sink,
    so a late purchase that bridges two sessions merges them.
    """
    folder = state_dir or stream_state_dir(spark, "customer_order_sessions", feeds_dir)
    src = stream_feed(spark, feeds_dir, "order_headers")
    events = src.select("customer_id", "order_id",
                        parse_feed_timestamp("order_purchase_timestamp").alias("purchase_ts")) \
        .where(F.col("purchase_ts").isNotNull() & F.col("customer_id").isNotNull())
    q = _until_caught_up(events.writeStream.format("parquet")
                         .option("checkpointLocation", f"{folder}/checkpoint")).start(f"{folder}/events")
    _run(q)
    ev = spark.read.parquet(f"{folder}/events").distinct()
    return gap_sessions(ev, "customer_id", "purchase_ts", "order_id", SESSION_GAP_SECONDS)


STREAM_CUSTOMER_ORDER_SESSIONS_SQL = f"""
WITH e AS (
    SELECT DISTINCT customer_id, order_id,
           {duckdb_timestamp('order_purchase_timestamp')} AS ts
    FROM order_headers
),
f AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                     OR epoch(ts) - epoch(lag(ts) OVER w) >= {SESSION_GAP_SECONDS}
                   THEN 1 ELSE 0 END AS is_start
    FROM e WHERE ts IS NOT NULL AND customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY ts, order_id)
),
s AS (
    SELECT *, sum(is_start) OVER (PARTITION BY customer_id ORDER BY ts, order_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM f
)
SELECT customer_id, min(ts) AS session_start, max(ts) + INTERVAL 24 HOUR AS session_end,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM s GROUP BY customer_id, sid
"""

