"""Product categories that are bought together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import checkpoint_dir


def order_baskets(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct known categories of each order, as an array."""
    lines = order_items.select("order_id", "product_id").distinct()
    known = products.select("product_id", "product_category_name").where(F.col("product_category_name").isNotNull()).distinct()
    return lines.join(known, "product_id").groupBy("order_id").agg(F.collect_set("product_category_name").alias("items"))


def category_basket_rules(order_items: DataFrame, products: DataFrame, one_in: int = 1000) -> DataFrame:
    """Rules over the sets of categories, of any size, that at least one in ``one_in`` baskets contains.

    Each frequent set gives one row per member as ``consequent``, with the
    others as ``antecedent``: the baskets with the whole set, the share of
    them among those with the antecedent, and its ratio to the consequent's
    share of all baskets.  The sets come from frequent-pattern trees that
    Spark grows for groups of categories apart.
    """
    checkpoint_dir(order_items.sparkSession)
    # Growing the trees reads the baskets more than once.
    baskets = order_baskets(order_items, products).checkpoint()
    count = baskets.count()
    # The threshold is a hair lower than asked, so that rounding loses no set; the exact rule follows.
    model = FPGrowth(minSupport=(1 - 1e-9) / one_in, minConfidence=0.0).fit(baskets)
    orders = F.round(F.col("support") * count).cast("long")
    return model.associationRules.withColumn("orders", orders).where(F.col("orders") * one_in >= count).select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"), "orders", "confidence", "lift")
