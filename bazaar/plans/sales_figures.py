"""Revenue, category sales and retention kept up to date by batches of orders."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.keyed_rows import stored
from bazaar.operators.sales_figures import (CONTRIBUTION, MONTH, REVENUE, SALES, order_contributions, summed,
                                            taken_out)
from bazaar.plans.buckets import BucketStore
from bazaar.plans.warehouse import WAREHOUSE_DB

FIGURES = "figure string, label string, amount decimal(28,2), rows long"
MONTHS = "account string, label string, rows long"


def _accounts(before: DataFrame, moved: DataFrame) -> DataFrame:
    """By how much the accounts with an order, and those with orders in several months, change; as rows of the figures."""
    # An account has few months, so one shuffle serves both sums.
    months = before.selectExpr("account", "label", "rows AS old", "rows").unionByName(
        moved.selectExpr("account", "label", "0L AS old", "rows")).repartition("account").groupBy("account", "label").agg(
        F.sum("old").alias("old"), F.sum("rows").alias("new"))
    seen = months.groupBy("account").agg(F.count_if(F.col("old") > 0).alias("old"), F.count_if(F.col("new") > 0).alias("new"))
    counts = F.array(*(F.struct(F.lit(name).alias("figure"), (F.count_if(F.col("new") > least) - F.count_if(F.col("old") > least)).alias("rows"))
                       for name, least in (("accounts", 0), ("returning", 1))))
    return seen.agg(counts.alias("counts")).select(F.inline("counts")).selectExpr(
        "figure", "'all' AS label", "CAST(null AS decimal(28,2)) AS amount", "rows")


def merge_parts(store: BucketStore, parts: int = 16) -> None:
    """Sum up the buckets that at least ``parts`` batches have added to."""
    orders, accounts = store.crowded("contributions", parts), store.crowded("account_months", parts)
    if orders or accounts:
        store.replace({
            "contributions": (summed(store.read("contributions", CONTRIBUTION, orders), "order_id", "figure", "label", "account")
                              .withColumn("amount", F.col("amount").cast("decimal(28,2)")), "order_id", orders),
            "account_months": (store.read("account_months", MONTHS, accounts).groupBy("account", "label").agg(
                F.sum("rows").alias("rows")).where("rows > 0"), "account", accounts)})


def _counted_before(store: BucketStore, batch: Mapping[str, DataFrame]) -> DataFrame:
    """The saved contributions of the orders in ``batch``."""
    if not store.holds("contributions"):
        return store.read("contributions", CONTRIBUTION)
    ids = stored(reduce(DataFrame.union, (batch[feed].select("order_id") for feed in (
        "order_headers", "order_items", "order_payments"))).distinct())
    before = store.read("contributions", CONTRIBUTION, store.touched(ids, "order_id"))
    # Few orders come again in most batches; then the saved rows needn't be shuffled to find theirs.
    again = stored(ids.join(before.select("order_id"), "order_id", "left_semi"))
    return before.join(again, "order_id", "left_semi")


def fold_order_batch(spark: SparkSession, batch: Mapping[str, DataFrame], store_name: str,
                     db: str = WAREHOUSE_DB, buckets: int = 64) -> DataFrame:
    """Fold a batch of whole orders into the saved figures and return them.

    ``batch`` has the ``order_headers``, ``order_items`` and ``order_payments``
    rows of its orders, and the full ``customers``, ``products`` and
    ``category_translation``.  An order that came before is replaced: what it
    had counted is taken out first.  Only the hash buckets of the batch's
    orders and accounts are read.  Nothing in them is rewritten: changes are
    added, and what an order counts is the sum of its rows.  All figures change
    as one, so a repeated or resumed batch gives the same result.
    """
    store = BucketStore(spark, db, store_name, buckets)
    merge_parts(store)
    added = store.write("contributions", order_contributions(batch).unionByName(taken_out(_counted_before(store, batch))), "order_id")
    changes = store.rows_of(added, CONTRIBUTION)

    moved = store.write("account_months", changes.where(F.col("figure") == MONTH).select("account", "label", "rows"), "account")
    months = store.read("account_months", MONTHS, [bucket for _, bucket in moved])
    figures = summed(reduce(DataFrame.unionByName, (
        store.read("figures", FIGURES), changes.where(F.col("figure") != MONTH).select("figure", "label", "amount", "rows"),
        _accounts(months, store.rows_of(moved, MONTHS)))), "figure", "label")
    store.replace({"figures": (figures.withColumn("amount", F.col("amount").cast("decimal(28,2)")), "figure", list(range(store.buckets)))},
                  added | moved)
    return sales_figures(store)


def sales_figures(store: BucketStore) -> DataFrame:
    """The saved figures: ``amount`` per month and category, and the ``rate`` of accounts that bought in several months."""
    figures = store.read("figures", FIGURES)
    amounts = figures.where(F.col("figure").isin(REVENUE, SALES)).select(
        "figure", "label", "amount", F.lit(None).cast("double").alias("rate"))
    count = {name: F.max(F.when(F.col("figure") == name, F.col("rows"))) for name in ("returning", "accounts")}
    rate = figures.agg((F.coalesce(count["returning"], F.lit(0)) / count["accounts"]).alias("rate")).selectExpr(
        "'retention_rate' AS figure", "'all' AS label", "CAST(null AS decimal(28,2)) AS amount", "rate")
    return amounts.unionByName(rate)
