"""Upserts of order headers into a lasting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.plans.buckets import BucketStore
from bazaar.plans.warehouse import WAREHOUSE_DB, run_folder
from bazaar.schemas import FEED_SCHEMAS
from bazaar.sources.feeds import read_feeds

ORDERS = "merged_orders"
_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEED_SCHEMAS["order_headers"])


def split_order_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of orders with one distinct row in the batch, and the rows of all others.

    Exact repeats count once.  An order with several distinct rows is
    ambiguous, and none of them is accepted.
    """
    rows = batch.distinct()
    variants = rows.groupBy("order_id").agg(F.count("*").alias("_variants"))
    flagged = rows.join(variants, "order_id")
    return tuple(flagged.where(rule).select(*batch.columns) for rule in ("_variants = 1", "_variants > 1"))


def merge_order_batch(spark: SparkSession, batch: DataFrame, db: str = WAREHOUSE_DB, buckets: int = 64) -> DataFrame:
    """Upsert a batch into the orders table by exact ``order_id``; returns the merged table.

    Accepted rows insert or replace their order, ambiguous ones are written to
    a folder of rejects, and all other orders stay as they are.  Only the hash
    buckets of the batch's orders are read and rewritten.  Merging a batch
    again changes nothing.
    """
    folder = run_folder(spark, "orders_merge")
    accepted, rejects = split_order_batch(batch)
    accepted.write.parquet(f"{folder}/accepted")
    rejects.write.parquet(f"{folder}/rejects")
    accepted = spark.read.schema(_SCHEMA).parquet(f"{folder}/accepted")
    store = BucketStore(spark, db, ORDERS, buckets)
    touched = store.touched(accepted, "order_id")
    kept = store.read("orders", _SCHEMA, touched).join(accepted.select("order_id"), "order_id", "left_anti")
    store.replace({"orders": (kept.unionByName(accepted), "order_id", touched)})
    return store.read("orders", _SCHEMA)


def merge_orders_upsert(spark: SparkSession, feeds_dir: str, db: str = WAREHOUSE_DB) -> DataFrame:
    """Merge the order-header feed into the orders table, which the first run creates."""
    return merge_order_batch(spark, read_feeds(spark, feeds_dir)["order_headers"], db)
