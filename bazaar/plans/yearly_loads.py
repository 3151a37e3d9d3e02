"""Loads that add orders to a lasting warehouse, with surrogate keys that never change."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.keyed_rows import distinct_rows, missing_parents, split_repeats
from bazaar.functions.keys import assign_dense_keys
from bazaar.operators.orders import VALID_ORDERS_SQL, dated, with_times
from bazaar.plans.warehouse import WAREHOUSE_DB, publish_folder, published_folder, run_folder
from bazaar.schemas import NATURAL_KEYS
from bazaar.session import unique_suffix
from bazaar.sources.feeds import read_feeds

KEYS = "entity string, id string, surrogate_key long, first_year int"
#: Columns that name an entity, by the staged table that has them.
REFERENCES = {"orders": {"customer": "customer_id"}, "items": {"product": "product_id", "seller": "seller_id"}}


class LoadedYears:
    """The folders of all loads so far, by year; one catalog change adds a load."""

    def __init__(self, spark: SparkSession, db: str, name: str):
        self.spark, self.db, self.name = spark, db, name
        folder = published_folder(spark, db, name)
        self.folders = {r["year"]: r["path"] for r in spark.read.parquet(f"{folder}/loads").collect()} if folder else {}

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """The rows that all loads stored in one table: ``keys``, ``orders``, ``items``, ``payments`` or ``reviews``."""
        if not self.folders:
            return self.spark.createDataFrame([], schema)
        paths = [f"{folder}/{table}" for folder in self.folders.values()]
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(*paths)

    def add(self, year: int, folder: str) -> None:
        self.folders[year] = folder
        self.spark.createDataFrame(list(self.folders.items()), "year int, path string").coalesce(1).write.parquet(f"{folder}/loads")
        publish_folder(self.spark, self.db, self.name, folder)


def new_keys(staged: Mapping[str, DataFrame], known: DataFrame, year: int) -> DataFrame:
    """The next free keys, in code-point order, for the ids of a load that no earlier one had."""
    ids = reduce(DataFrame.unionByName, (
        staged[table].select(F.lit(entity).alias("entity"), F.col(column).alias("id"))
        for table, columns in REFERENCES.items() for entity, column in columns.items())).distinct()
    fresh = assign_dense_keys(ids.join(known, ["entity", "id"], "left_anti"), ["entity", "id"], "position")
    # One row per kind of entity: where its ids start among the new ones, and its last key so far.
    starts = fresh.groupBy("entity").agg((F.min("position") - 1).alias("before"))
    last = known.groupBy("entity").agg(F.max("surrogate_key").alias("last"))
    shifts = starts.join(last, "entity", "left")
    return fresh.join(F.broadcast(shifts), "entity").select(
        "entity", "id", (F.col("position") - F.col("before") + F.coalesce("last", F.lit(0))).alias("surrogate_key"),
        F.lit(year).alias("first_year"))


def with_keys(rows: DataFrame, keys: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """``rows`` with each id column replaced by the surrogate key of its entity."""
    for entity, column in columns.items():
        named = keys.where(F.col("entity") == entity).select(F.col("id").alias(column), F.col("surrogate_key").alias(f"{entity}_key"))
        rows = rows.join(named, column).drop(column)
    return rows


def load_year(spark: SparkSession, loaded: LoadedYears, year: int, staged: Mapping[str, DataFrame]) -> None:
    """Store a year's staged ``orders``, ``items``, ``payments`` and ``reviews``, unless that year is stored already.

    The batch gets its keys and is written to a folder of its own; the files
    of earlier loads stay as they are.  The load counts from one catalog change
    on, so a stopped one is simply done again.
    """
    if year in loaded.folders:
        return
    folder = run_folder(spark, loaded.name)
    known = loaded.read("keys", KEYS)
    new_keys(staged, known, year).write.parquet(f"{folder}/keys")
    keys = known.unionByName(spark.read.schema(KEYS).parquet(f"{folder}/keys"))
    for name, rows in staged.items():
        with_keys(rows, keys, REFERENCES.get(name, {})).write.option("compression", "zstd").parquet(f"{folder}/{name}")
    loaded.add(year, folder)


def orders_with_children(feeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The valid orders and the distinct child rows of each, with the purchase year in ``_year``.

    Lines of unknown products or sellers are left out.
    """
    headers, lines = feeds["order_headers"], feeds["order_items"]
    strangers = missing_parents(headers, "customer_id", feeds["customers"], "customer_id")

    def valid(rows: DataFrame) -> DataFrame:
        known = rows.where(F.col("customer_id").isNotNull()).join(strangers, "customer_id", "left_anti")
        return dated(with_times(known)).select(*headers.columns, F.year("purchase_ts").alias("_year"))

    single, repeated = map(valid, split_repeats(headers, ["order_id"]))
    years = single.select("order_id", "_year").unionByName(repeated.select("order_id", "_year").distinct())
    items = distinct_rows(lines, NATURAL_KEYS["order_items"])
    for column, feed in (("product_id", "products"), ("seller_id", "sellers")):
        unknown = missing_parents(lines, column, feeds[feed], column)
        items = items.where(F.col(column).isNotNull()).join(unknown, column, "left_anti")
    children = {"items": items} | {name: distinct_rows(feeds[feed], NATURAL_KEYS[feed])
                                   for name, feed in (("payments", "order_payments"), ("reviews", "order_reviews"))}
    return {"orders": single.unionByName(repeated)} | {
        name: rows.join(years, "order_id") for name, rows in children.items()}


def load_orders_by_year(spark: SparkSession, feeds: Mapping[str, DataFrame], db: str, name: str) -> LoadedYears:
    """Load the valid orders of each purchase year in turn, with the distinct child rows of their orders.

    All years that aren't stored yet are staged in one pass over the feeds;
    each year's part is removed after its load.
    """
    loaded = LoadedYears(spark, db, name)
    staging = run_folder(spark, f"{name}_staging")
    staged = {}
    for table, rows in orders_with_children(feeds).items():
        rows.where(~F.col("_year").isin(list(loaded.folders))).write.option("compression", "zstd") \
            .partitionBy("_year").parquet(f"{staging}/{table}")
        staged[table] = rows.schema
    years = spark.read.schema(staged["orders"]).parquet(f"{staging}/orders").select("_year").distinct().collect()
    files = spark._jvm.org.apache.hadoop.fs
    for year in sorted(r[0] for r in years):
        load_year(spark, loaded, year, {
            table: spark.read.schema(schema).parquet(f"{staging}/{table}").where(F.col("_year") == year).drop("_year")
            for table, schema in staged.items()})
        for table in staged:
            # Written above, by this run alone.
            path = files.Path(f"{staging}/{table}/_year={year}")
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return loaded


def load_warehouse_incrementally(spark: SparkSession, feeds_dir: str, db: str = WAREHOUSE_DB) -> DataFrame:
    """Load the feeds year by year into a new warehouse; returns its key map."""
    name = f"yearly_loads_{unique_suffix().replace('-', '_')}"
    return load_orders_by_year(spark, read_feeds(spark, feeds_dir), db, name).read("keys", KEYS)


YEARLY_KEYS_SQL = f"""
WITH {VALID_ORDERS_SQL},
items AS (
    SELECT i.*, year(o.purchase_ts) AS y FROM order_items i JOIN valid_orders o USING (order_id)
    WHERE i.product_id IN (SELECT product_id FROM products) AND i.seller_id IN (SELECT seller_id FROM sellers)
), used AS (
    SELECT 'customer' AS entity, customer_id AS id, year(purchase_ts) AS y FROM valid_orders
    UNION ALL SELECT 'product', product_id, y FROM items UNION ALL SELECT 'seller', seller_id, y FROM items
), firsts AS (SELECT entity, id, CAST(min(y) AS INT) AS first_year FROM used GROUP BY entity, id)
SELECT entity, id, row_number() OVER (PARTITION BY entity ORDER BY first_year, id) AS surrogate_key, first_year FROM firsts
"""
