"""Product recommendations from what persons bought together or one order after another.

Purchases are compared along each person's orders: the products of an order
with each other and with those of the order before it.  An order has few
lines, so the pairs grow with the orders, however many one person placed.

Persons and products are numbered first, and what several steps read is stored
once, so that the many rows of purchases and pairs hold short numbers, not ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.keyed_rows import numbered, stored
from bazaar.functions.ranking import top_k_per_group
from bazaar.operators.customers import previous_in_sequence
from bazaar.operators.orders import person_purchases

#: Best sellers that fill up the list of a person with few purchases.
BEST_SELLERS = 50
#: Similar products kept per product.
SIMILAR = 50


def companions(purchases: DataFrame) -> DataFrame:
    """How often two products met: ``product``, ``other``, ``met``, in both directions.

    ``purchases`` has a row per person and order: ``person``, ``purchase_ts``
    and ``basket``, a struct of ``order_id`` and its distinct ``products``.
    """
    ordered = previous_in_sequence(purchases.select("person", "purchase_ts", "basket"), "person", "purchase_ts", "basket")
    # An order of two persons is one purchase all the same.
    steps = ordered.select("basket", F.explode(F.array("basket", "prev_basket")).alias("near")) \
        .where(F.col("near").isNotNull()).distinct()
    pairs = steps.select((F.col("basket.order_id") == F.col("near.order_id")).alias("same"), "near.products",
                         F.explode("basket.products").alias("product")) \
        .select("same", "product", F.explode("products").alias("other")).where(F.col("product") != F.col("other"))
    # Within one order each pair comes twice already; between two orders once.
    both = F.array(F.struct("product", "other"), F.struct(F.col("other").alias("product"), F.col("product").alias("other")))
    return pairs.select(F.inline(F.when(F.col("same"), F.slice(both, 1, 1)).otherwise(both))) \
        .groupBy("product", "other").agg(F.count("*").alias("met"))


def similar_products(met: DataFrame, per_product: int = SIMILAR) -> DataFrame:
    """For each product those that follow it more often than chance explains.

    ``gain`` is the share of a product's companions that the other one holds
    beyond its expected count, two standard deviations and one meeting.
    """
    totals = stored(met.groupBy("product").agg(F.sum("met").alias("total")))
    others = totals.select(F.col("product").alias("other"), F.col("total").alias("other_total"))
    whole = totals.agg(F.sum("total")).scalar()
    expected = F.col("total") * F.col("other_total") / whole
    gains = met.where(F.col("met") > 1).join(totals, "product").join(others, "other").select(
        "product", "other", ((F.col("met") - expected - 2 * F.sqrt(expected) - 1) / F.col("total")).alias("gain"))
    return top_k_per_group(gains.where("gain > 0"), ["product"], [F.col("gain").desc(), F.col("other")],
                           per_product, "_position", spread_by="other").drop("_position")


def recommend_products(order_items: DataFrame, order_headers: DataFrame, customers: DataFrame,
                       products: DataFrame, per_person: int = 5) -> DataFrame:
    """The ``per_person`` products that each person with a valid order most likely buys next.

    A product's score is its share of all purchases plus the mean gain that the
    person's own products lend it.  Products that the person has bought are
    left out, and so are unknown ones.  Ties go to the smaller product id.
    """
    names = numbered(products.groupBy("product_id").agg(F.min("product_category_name").alias("product_category_name")),
                     "product", "product_id")
    persons = numbered(customers.select("customer_unique_id").where(F.col("customer_unique_id").isNotNull()).distinct(),
                       "person", "customer_unique_id")
    accounts = customers.join(persons, "customer_unique_id").select("customer_id", F.col("person").alias("customer_unique_id"))
    baskets = order_items.select("order_id", "product_id").join(names.select("product_id", "product"), "product_id") \
        .groupBy("order_id").agg(F.collect_set("product").alias("products"))
    # Orders without known products count as steps between the others.
    purchases = stored(person_purchases(order_headers, accounts).join(baskets, "order_id", "left").select(
        F.col("customer_unique_id").alias("person"), "purchase_ts",
        F.struct("order_id", F.coalesce("products", F.array().cast("array<bigint>")).alias("products")).alias("basket")))
    bought = stored(purchases.select("person", F.explode("basket.products").alias("product")).distinct())
    popularity = stored(bought.groupBy("product").agg((F.count("*") / bought.agg(F.count("*")).scalar()).alias("share")))
    # A list of fixed length, so it can stand in the plan.
    best = popularity.orderBy(F.col("share").desc(), "product").limit(BEST_SELLERS).collect()
    ids = [row["product"] for row in best]
    chosen = "array<struct<product: bigint, score: double>>"
    listed = F.array(*(F.struct(F.lit(row["product"]).alias("product"), F.lit(row["share"]).alias("score")) for row in best)).cast(chosen)
    holdings = stored(bought.groupBy("person").agg(
        F.count("*").alias("held"), F.collect_set(F.when(F.col("product").isin(ids), F.col("product"))).alias("known")))

    similar = similar_products(stored(companions(purchases))).withColumnRenamed("product", "own") \
        .join(popularity.withColumnRenamed("product", "other"), "other")
    gained = bought.withColumnRenamed("product", "own").join(similar, "own").groupBy("person", F.col("other").alias("product")) \
        .agg(F.sum("gain").alias("gain"), F.max("share").alias("share")).join(bought, ["person", "product"], "left_anti")
    scored = gained.join(holdings.select("person", "held"), "person").select(
        "person", "product", (F.col("share") + F.col("gain") / F.col("held")).alias("score"))
    liked = top_k_per_group(scored, ["person"], [F.col("score").desc(), F.col("product")], per_person, "_position",
                            spread_by="product").groupBy("person").agg(F.collect_list(F.struct("product", "score")).alias("liked"))

    own = F.coalesce("liked", F.array().cast(chosen))
    rest = F.filter(listed, lambda b: ~F.array_contains("known", b["product"])
                    & ~F.exists(own, lambda o: o["product"] == b["product"]))
    best_first = F.array_sort(F.transform(F.concat(own, rest), lambda c: F.struct(
        (-c["score"]).alias("minus"), c["product"].alias("product"))))
    return holdings.join(liked, "person", "left").select("person", F.slice(best_first, 1, per_person).alias("chosen")) \
        .join(persons, "person").select("customer_unique_id", F.posexplode("chosen").alias("position", "chosen")).select(
        "customer_unique_id", (F.col("position") + 1).alias("position"), F.col("chosen.product").alias("product"),
        (-F.col("chosen.minus")).alias("score")).join(names, "product").select(
        "customer_unique_id", "position", "product_id", "product_category_name", "score")
