"""Jobs that correct values of the feeds and write the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators.cities import city_spellings, with_standard_city
from bazaar.operators.repairs import repair_report, repaired_feeds
from bazaar.plans.warehouse import run_folder
from bazaar.sources.feeds import read_changes, read_feeds


def clean_city_tables(spark: SparkSession, customers: DataFrame, sellers: DataFrame, folder: str) -> DataFrame:
    """Write both tables with one spelling per city under ``folder``; returns every text with its standard."""
    city_spellings(customers, sellers).write.parquet(f"{folder}/spellings")
    spellings = spark.read.parquet(f"{folder}/spellings")
    with_standard_city(customers, "customer_city", spellings).write.parquet(f"{folder}/customers")
    with_standard_city(sellers, "seller_city", spellings).write.parquet(f"{folder}/sellers")
    return spellings


def clean_city_names(spark: SparkSession, feeds_dir: str) -> DataFrame:
    feeds = read_feeds(spark, feeds_dir)
    return clean_city_tables(spark, feeds["customers"], feeds["sellers"], run_folder(spark, "clean_cities"))


def repair_feeds_to(spark: SparkSession, feeds_dir: str, folder: str) -> DataFrame:
    """Write the six repaired feeds as ``<folder>/<feed>.parquet``; returns every corrected value."""
    repaired = repaired_feeds(read_feeds(spark, feeds_dir), read_changes(spark, feeds_dir, "customer"),
                              read_changes(spark, feeds_dir, "seller"))
    for name, feed in repaired.items():
        feed.drop("repairs").write.parquet(f"{folder}/{name}.parquet")
    return repair_report(repaired)


def repair_feeds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return repair_feeds_to(spark, feeds_dir, run_folder(spark, "repaired_feeds"))
