"""Building, checking and quarantining the star schema.

``build_warehouse`` turns the feeds into the eleven tables (lazily).
``warehouse_violations`` evaluates every constraint the load enforces --
required columns, widths and timestamp texts on the feeds; primary keys and
the fifteen declared foreign keys on the built tables -- as one small
DataFrame of (check, violations), so a load can refuse before writing.
``quarantine_feeds`` is the forgiving alternative: it sets failing rows aside
with the first rule they break and keeps the rest consistent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.keyed_rows import missing_parents, split_repeats
from bazaar.functions.timestamps import is_valid_timestamp
from bazaar.operators import dimensions as dims
from bazaar.operators import facts
from bazaar.operators.quality import (check_lengths, check_not_null, check_types,
                                      foreign_key_violations)
from bazaar.schemas import (FEED_SCHEMAS, FEEDS, NATURAL_KEYS, REQUIRED_COLUMNS, TEXT_WIDTHS,
                            TIMESTAMP_COLUMNS, WAREHOUSE_REFERENCES, WAREHOUSE_TABLES)


def build_warehouse(feeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven dimensions and four facts, as the dim_* and fact_* operators define them."""
    dim_customer = dims.dim_customer(feeds["customers"])
    dim_seller = dims.dim_seller(feeds["sellers"])
    dim_category = dims.dim_category(feeds["category_translation"])
    dim_product = dims.dim_product(feeds["products"], dim_category)
    dim_payment_type = dims.dim_payment_type(feeds["order_payments"])
    dim_review_score = dims.dim_review_score(feeds["order_reviews"])
    dim_date = dims.dim_date(feeds["order_headers"], feeds["order_items"], feeds["order_reviews"])
    return {
        "dim_date": dim_date,
        "dim_customer": dim_customer,
        "dim_seller": dim_seller,
        "dim_category": dim_category,
        "dim_product": dim_product,
        "dim_payment_type": dim_payment_type,
        "dim_review_score": dim_review_score,
        "fact_orders": facts.fact_orders(feeds["order_headers"], dim_customer),
        "fact_order_items": facts.fact_order_items(feeds["order_items"], dim_product, dim_seller),
        "fact_payments": facts.fact_payments(feeds["order_payments"], dim_payment_type),
        "fact_reviews": facts.fact_reviews(feeds["order_reviews"], dim_review_score),
    }


def _count_row(name: str, df: DataFrame, value: Column) -> DataFrame:
    return df.agg(F.coalesce(value, F.lit(0)).cast("long").alias("violations")) \
        .select(F.lit(name).alias("check"), "violations")


def feed_violations(feeds: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Null, width and timestamp violations of the feeds, one row per check."""
    return [
        _count_row("check_not_null", check_not_null(feeds), F.sum("missing_rows")),
        _count_row("check_lengths", check_lengths(feeds), F.sum("over_rows")),
        _count_row("check_types", check_types(feeds), F.sum("bad_rows")),
    ]


def table_violations(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Primary-key and foreign-key violations of the built tables, one row per check."""
    out = []
    for name, (_, key) in WAREHOUSE_TABLES.items():
        null_key = F.lit(False)
        for k in key:
            null_key = null_key | F.col(k).isNull()
        v = tables[name].groupBy(*key).agg(F.count(F.lit(1)).alias("_n")) \
            .where((F.col("_n") > 1) | null_key)
        out.append(_count_row(f"primary key {name}({', '.join(key)})", v, F.count(F.lit(1))))
    for child, col, parent, pcol in WAREHOUSE_REFERENCES:
        v = foreign_key_violations(tables[child], col, tables[parent], pcol)
        out.append(_count_row(f"foreign key {child}.{col} -> {parent}.{pcol}", v,
                              F.sum("child_rows")))
    return out


def warehouse_violations(feeds: Mapping[str, DataFrame],
                         tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every check of a load as (check, violations); evaluated as one Spark job."""
    parts = feed_violations(feeds) + table_violations(tables)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- quarantine -------------------------------------------------------------

def _rule_checks(feed: str) -> list[tuple[str, Column]]:
    """Row-level rules in reporting order: (rule name, failing condition)."""
    schema = FEED_SCHEMAS[feed]
    required = []
    for c in REQUIRED_COLUMNS[feed]:
        is_text = schema[c].dataType.typeName() == "string"
        required.append(F.col(c).isNull() | (F.col(c) == "") if is_text else F.col(c).isNull())
    width = [F.length(c) > w for c, w in TEXT_WIDTHS[feed].items()]
    stamps = [F.col(c).isNotNull() & (F.col(c) != "") & ~is_valid_timestamp(c)
              for c in TIMESTAMP_COLUMNS.get(feed, ())]

    def any_of(conds: list[Column]) -> Column:
        out = F.lit(False)
        for c in conds:
            out = out | F.coalesce(c, F.lit(False))
        return out

    return [("required column missing", any_of(required)),
            ("text too wide", any_of(width)),
            ("invalid timestamp", any_of(stamps))]


def _first_rule(df: DataFrame, feed: str) -> DataFrame:
    """Distinct rows with ``_rule``: the first row-level rule they fail, or null."""
    rules = _rule_checks(feed)
    rule = F.lit(None).cast("string")
    for name, cond in reversed(rules):
        rule = F.when(cond, F.lit(name)).otherwise(rule)
    keys = list(NATURAL_KEYS[feed])
    single, repeated = split_repeats(df, keys)
    conflicts = repeated.groupBy(*keys).agg(F.count(F.lit(1)).alias("_variants")) \
        .where(F.col("_variants") > 1).select(*keys, F.lit("conflicting key rows").alias("_conflict"))
    flagged = repeated.join(conflicts, keys, "left").withColumn("_rule", F.coalesce(rule, F.col("_conflict")))
    return single.withColumn("_rule", rule).unionByName(flagged.drop("_conflict"))


def quarantine_feeds(feeds: Mapping[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Split the distinct rows of every feed into clean rows and failing rows.

    Row rules come first (required, width, timestamp, conflicting key rows);
    then references are checked parent first against *clean* parents:
    product to category; order to customer; item to order, product and
    seller; payment and review to order.  Returns the clean feeds and one
    table of (feed, rule, row) for everything set aside.

    The repeated keys and the missing parents are found here, once; both
    results then read the feeds again and leave most rows where they are.
    """
    flagged = {f: _first_rule(feeds[f], f) for f in FEEDS}

    def clean(f: str) -> DataFrame:
        return flagged[f].where(F.col("_rule").isNull())

    def orphan(f: str, col: str, parent: str, name: str) -> None:
        missing = missing_parents(feeds[f], col, clean(parent), col).withColumn("_orphan", F.lit(name))
        flagged[f] = flagged[f].join(missing, col, "left") \
            .withColumn("_rule", F.coalesce("_rule", "_orphan")).drop("_orphan")

    orphan("products", "product_category_name", "category_translation", "unknown category")
    orphan("order_headers", "customer_id", "customers", "unknown customer")
    orphan("order_items", "order_id", "order_headers", "unknown order")
    orphan("order_items", "product_id", "products", "unknown product")
    orphan("order_items", "seller_id", "sellers", "unknown seller")
    orphan("order_payments", "order_id", "order_headers", "unknown order")
    orphan("order_reviews", "order_id", "order_headers", "unknown order")

    clean_feeds = {f: clean(f).select(*FEED_SCHEMAS[f].fieldNames()) for f in FEEDS}
    rejected = None
    for f in FEEDS:
        cols = FEED_SCHEMAS[f].fieldNames()
        part = flagged[f].where(F.col("_rule").isNotNull()).select(
            F.lit(f).alias("feed"), F.col("_rule").alias("rule"),
            F.to_json(F.struct(*cols)).alias("row"))
        rejected = part if rejected is None else rejected.unionByName(part)
    return clean_feeds, rejected
