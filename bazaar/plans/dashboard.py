"""The published dashboard table: wide order lines, divided by year and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators.dashboard import dashboard_lines
from bazaar.plans.warehouse import WAREHOUSE_DB, publish_folder, published_folder, published_warehouse, run_folder
from bazaar.plans.warehouse_reports import load_warehouse_from_csv

DASHBOARD = "published_dashboard"


def write_dashboard_table(spark: SparkSession, lines: DataFrame, db: str = WAREHOUSE_DB) -> None:
    """Write ``lines`` in one folder per order year and month, then replace the table of a previous run in one step.

    Lines are brought together by month; adaptive execution gives a large month several files.
    """
    folder = run_folder(spark, "dashboard")
    lines.hint("rebalance", "order_year", "order_month").write.partitionBy("order_year", "order_month") \
        .option("compression", "zstd").parquet(f"{folder}/lines")
    publish_folder(spark, db, DASHBOARD, folder)


def published_dashboard(spark: SparkSession, db: str = WAREHOUSE_DB) -> DataFrame:
    """The current dashboard table; a filter on ``order_year`` and ``order_month`` reads only their folders."""
    return spark.read.parquet(f"{published_folder(spark, db, DASHBOARD)}/lines")


def build_dashboard_table(spark: SparkSession, feeds_dir: str, db: str = WAREHOUSE_DB) -> DataFrame:
    """Refresh the warehouse from CSV files and publish its order lines as one wide table."""
    load_warehouse_from_csv(spark, feeds_dir, db)
    write_dashboard_table(spark, dashboard_lines(published_warehouse(spark, db)), db)
    return published_dashboard(spark, db).drop("order_year", "order_month")
