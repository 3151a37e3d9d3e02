"""Synthetic-feed jobs sized from an existing folder of feeds.

Each job generates stand-in rows in a feed's columns.  Sizes follow the
given feeds (one generated row per distinct id of the corresponding feed),
so a stand-in data set has the shape and scale of the real one; generated
orders number five per customer.  Small feeds still give 200 customers, 50
sellers, 100 products and 1,000 orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import synth
from bazaar.plans.warehouse import run_folder
from bazaar.schemas import FEEDS
from bazaar.sources.feeds import read_feeds

ORDERS_PER_CUSTOMER = 5


#: Rows generated at least, however small the given feeds.
LEAST = {"customers": 200, "sellers": 50, "products": 100, "orders": 1000}


def _distinct(df: DataFrame, column: str) -> int:
    return df.select(column).where(F.col(column).isNotNull()).distinct().count()


def gen_customers(spark: SparkSession, feeds_dir: str, seed: int = synth.DEFAULT_SEED) -> DataFrame:
    n = max(LEAST["customers"], _distinct(read_feeds(spark, feeds_dir)["customers"], "customer_id"))
    return synth.gen_customers(spark, n, seed)


def gen_sellers(spark: SparkSession, feeds_dir: str, seed: int = synth.DEFAULT_SEED) -> DataFrame:
    n = max(LEAST["sellers"], _distinct(read_feeds(spark, feeds_dir)["sellers"], "seller_id"))
    return synth.gen_sellers(spark, n, seed)


def gen_products(spark: SparkSession, feeds_dir: str, seed: int = synth.DEFAULT_SEED) -> DataFrame:
    n = max(LEAST["products"], _distinct(read_feeds(spark, feeds_dir)["products"], "product_id"))
    return synth.gen_products(spark, n, seed)


def gen_translations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return synth.gen_translations(read_feeds(spark, feeds_dir)["products"])


def gen_orders(spark: SparkSession, feeds_dir: str, seed: int = synth.DEFAULT_SEED) -> DataFrame:
    customers = read_feeds(spark, feeds_dir)["customers"]
    n = max(LEAST["orders"], ORDERS_PER_CUSTOMER * _distinct(customers, "customer_id"))
    return synth.gen_orders(spark, customers, n, seed)


def gen_order_items(spark: SparkSession, feeds_dir: str,
                    seed: int = synth.DEFAULT_SEED) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return synth.gen_order_items(f["order_headers"], f["products"], f["sellers"], seed)


def gen_payments(spark: SparkSession, feeds_dir: str, seed: int = synth.DEFAULT_SEED) -> DataFrame:
    return synth.gen_payments(read_feeds(spark, feeds_dir)["order_items"], seed)


def gen_reviews(spark: SparkSession, feeds_dir: str, seed: int = synth.DEFAULT_SEED) -> DataFrame:
    return synth.gen_reviews(read_feeds(spark, feeds_dir)["order_headers"], seed)


def generate_feeds(spark: SparkSession, feeds_dir: str, seed: int = synth.DEFAULT_SEED) -> DataFrame:
    """Generate all eight feeds at the scale of ``feeds_dir`` and write them to a run folder.

    Returns one row per feed with the rows written.
    """
    f = read_feeds(spark, feeds_dir)
    n_customers = _distinct(f["customers"], "customer_id")
    folder = run_folder(spark, "synthetic")

    def written(name: str, feed: DataFrame) -> DataFrame:
        feed.write.mode("errorifexists").option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(feed.schema).parquet(f"{folder}/{name}")

    feeds = synth.generate_feeds(
        spark, n_customers=n_customers, n_sellers=_distinct(f["sellers"], "seller_id"),
        n_products=max(3, _distinct(f["products"], "product_id")),
        n_orders=ORDERS_PER_CUSTOMER * n_customers, seed=seed, keep=written)
    counts = None
    for name in FEEDS:
        part = feeds[name].agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("feed"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts
