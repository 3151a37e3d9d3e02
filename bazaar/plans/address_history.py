"""The lasting address history, and the analyses that need dated addresses."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import addresses
from bazaar.plans.warehouse import WAREHOUSE_DB, run_folder
from bazaar.sources.feeds import read_changes, read_feeds


def fold_address_changes(spark: SparkSession, records: DataFrame, table: str) -> DataFrame:
    """Fold a batch of address records into the history kept in ``table``; returns the new history.

    The new history and the records without a valid time are written to a new
    folder, then one catalog change points the table at it.
    """
    folder = run_folder(spark, "address_history")
    records.where(F.col("valid_from").isNull()).write.parquet(f"{folder}/rejects")
    known = spark.catalog.tableExists(table)
    if known:
        records = records.unionByName(spark.table(table), allowMissingColumns=True)
    addresses.address_versions(records).write.parquet(f"{folder}/history")
    if known:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}/history'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=f"{folder}/history", source="parquet")
    return spark.read.parquet(f"{folder}/history")


def maintain_address_history(spark: SparkSession, feeds_dir: str, db: str = WAREHOUSE_DB) -> DataFrame:
    """Fold the change records of customers and sellers into the history of their feed folder."""
    records = addresses.dated_addresses(read_changes(spark, feeds_dir, "customer"), "customer").unionByName(
        addresses.dated_addresses(read_changes(spark, feeds_dir, "seller"), "seller"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    source = sha256(feeds_dir.rstrip("/").encode()).hexdigest()[:12]
    return fold_address_changes(spark, records, f"{db}.address_history_{source}")


def revenue_by_state_restated(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir)
    return addresses.revenue_by_state_restated(f["order_payments"], f["order_headers"], f["customers"],
                                               read_changes(spark, feeds_dir, "customer"))

