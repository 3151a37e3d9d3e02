"""Corrections of feed values that would otherwise cost orders, sales or addresses in a load.

Each function returns its feed with an added ``repairs`` column: an array of
(column_name, old_value, new_value), empty for rows that were right.  The
values themselves are already corrected.  Repairing a repaired feed changes
nothing: a corrected value is valid, translated or no longer missing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.timestamps import parse_feed_timestamp
from bazaar.operators.addresses import ADDRESS, dated_addresses
from bazaar.schemas import FEED_SCHEMAS, TIMESTAMP_COLUMNS

REPAIRED_FEEDS = ("customers", "sellers", "products", "order_headers", "order_items", "order_reviews")


def _with_repairs(feed: DataFrame, corrected: dict[str, Column], columns: list[str]) -> DataFrame:
    """``columns`` of ``feed`` with each non-null correction in place of the value, and ``repairs``."""
    changes = F.filter(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("old_value"), new.alias("new_value"))
        for name, new in corrected.items()]), lambda change: change["new_value"].isNotNull())
    return feed.select(*[F.coalesce(corrected[c], F.col(c)).alias(c) if c in corrected else F.col(c) for c in columns],
                       changes.alias("repairs"))


def standard_timestamp(name: str) -> Column:
    """``yyyy/MM/dd HH:mm:ss`` or ``dd.MM.yyyy HH:mm`` as ``yyyy-MM-dd HH:mm:ss``; null for any other text.

    A text that names no real moment gives null too.
    """
    text = F.col(name)
    slashed = F.when(text.rlike(r"^\d{4}/\d\d/\d\d \d\d:\d\d:\d\d$") & (F.length(text) == 19),
                     F.translate(text, "/", "-"))
    dotted = F.when(text.rlike(r"^\d\d\.\d\d\.\d{4} \d\d:\d\d$") & (F.length(text) == 16), F.concat(
        F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"), F.substring(text, 1, 2),
        F.substring(text, 11, 6), F.lit(":00")))
    moment = F.coalesce(slashed, dotted)
    return F.when(parse_feed_timestamp(moment).isNotNull(), moment)


def repair_timestamps(feed: DataFrame, name: str) -> DataFrame:
    """The feed called ``name`` with its timestamp texts in the standard form where they name a real moment."""
    return _with_repairs(feed, {c: standard_timestamp(c) for c in TIMESTAMP_COLUMNS[name]}, feed.columns)


def _folded(name: str) -> Column:
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def repair_categories(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Products whose category has no translation take the translated name that differs in case or outer white space only.

    With several such names the category stays as it is.
    """
    column = "product_category_name"
    names = category_translation.where(F.col(column).isNotNull()).select(column).distinct()
    single = names.groupBy(_folded(column).alias("folded")).agg(F.min(column).alias("name"), F.count(F.lit(1)).alias("n")) \
        .where("n = 1").select("folded", "name")
    unknown = products.select(column).distinct().join(names, column, "left_anti")
    renamed = unknown.withColumn("folded", _folded(column)).join(single, "folded").select(column, "name")
    return _with_repairs(products.join(renamed, column, "left"), {column: F.col("name")}, products.columns)


def _given(value: Column) -> Column:
    return F.coalesce(value != "", F.lit(False))


def repair_addresses(table: DataFrame, changes: DataFrame, entity: str) -> DataFrame:
    """Customers or sellers with missing address parts taken from their latest dated change record.

    A row whose other parts contradict the record is left alone: it may be another address.
    Only rows with a missing part look for a record.
    """
    key, parts = f"{entity}_id", [f"{entity}_{part}" for part in ADDRESS]
    missing = [~_given(F.col(c)) for c in parts]
    incomplete = table.where(missing[0] | missing[1] | missing[2]).select(F.col(key).alias("id"))
    latest = dated_addresses(changes, entity).where(F.col("valid_from").isNotNull()) \
        .join(incomplete, "id", "left_semi").groupBy(F.col("id").alias(key)) \
        .agg(F.max(F.struct("valid_from", *ADDRESS)).alias("latest"))
    contradicts = F.lit(False)
    for part, column in zip(ADDRESS, parts):
        known = F.col(f"latest.{part}")
        contradicts = contradicts | (_given(F.col(column)) & _given(known) & (F.col(column) != known))
    corrected = {column: F.when(absent & ~contradicts & _given(F.col(f"latest.{part}")), F.col(f"latest.{part}"))
                 for part, column, absent in zip(ADDRESS, parts, missing)}
    return _with_repairs(table.join(latest, key, "left"), corrected, table.columns)


def repaired_feeds(feeds: Mapping[str, DataFrame], customer_changes: DataFrame,
                   seller_changes: DataFrame) -> dict[str, DataFrame]:
    """All six feeds that have corrections, each with its ``repairs`` column."""
    return {
        "customers": repair_addresses(feeds["customers"], customer_changes, "customer"),
        "sellers": repair_addresses(feeds["sellers"], seller_changes, "seller"),
        "products": repair_categories(feeds["products"], feeds["category_translation"]),
        **{name: repair_timestamps(feeds[name], name) for name in TIMESTAMP_COLUMNS},
    }


def repair_report(repaired: Mapping[str, DataFrame]) -> DataFrame:
    """Each corrected value per feed and id (the feed's first column), with the rows it was corrected in."""
    report = None
    for name, feed in repaired.items():
        part = feed.where(F.size("repairs") > 0).select(
            F.lit(name).alias("feed"), F.col(FEED_SCHEMAS[name].names[0]).alias("id"), F.inline("repairs"))
        report = part if report is None else report.unionByName(part)
    return report.groupBy("feed", "id", "column_name", "old_value", "new_value").agg(F.count(F.lit(1)).alias("rows"))


def _timestamp_repairs_sql(feed: str, column: str) -> str:
    return f"""
SELECT '{feed}' AS feed, {FEED_SCHEMAS[feed].names[0]} AS id, '{column}' AS column_name, {column} AS old_value,
       strftime(CASE WHEN regexp_full_match({column}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                     THEN try_strptime({column}, '%Y/%m/%d %H:%M:%S')
                     WHEN regexp_full_match({column}, '[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
                     THEN try_strptime({column}, '%d.%m.%Y %H:%M') END, '%Y-%m-%d %H:%M:%S') AS new_value
FROM {feed}"""


def _address_repairs_sql(entity: str, part: str) -> str:
    one, two = [f"{entity}_{p}" for p in ADDRESS if p != part]
    column = f"{entity}_{part}"
    return f"""
SELECT '{entity}s', t.{entity}_id, '{column}', t.{column}, nullif(c.{column}, '')
FROM {entity}s t JOIN (
    SELECT * FROM {entity}_changes
    WHERE regexp_full_match(changed_at, '[0-9-]{{10}} [0-9:]{{8}}') AND try_strptime(changed_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {entity}_id ORDER BY changed_at DESC) = 1
) c ON c.{entity}_id = t.{entity}_id
WHERE coalesce(t.{column}, '') = ''
  AND coalesce(nullif(t.{one}, '') = nullif(c.{one}, ''), true) AND coalesce(nullif(t.{two}, '') = nullif(c.{two}, ''), true)"""


#: The same report for DuckDB.
REPAIR_FEEDS_SQL = "WITH repairs AS (" + "\nUNION ALL".join([
    *(_timestamp_repairs_sql(feed, column) for feed, columns in TIMESTAMP_COLUMNS.items() for column in columns),
    *(_address_repairs_sql(entity, part) for entity in ("customer", "seller") for part in ADDRESS),
    """
SELECT 'products', product_id, 'product_category_name', p.product_category_name, t.name
FROM products p JOIN (
    SELECT lower(trim(product_category_name)) AS folded, min(product_category_name) AS name
    FROM category_translation GROUP BY folded HAVING count(DISTINCT product_category_name) = 1
) t ON t.folded = lower(trim(p.product_category_name))
WHERE p.product_category_name NOT IN (SELECT product_category_name FROM category_translation
                                      WHERE product_category_name IS NOT NULL)"""]) + """
)
SELECT feed, id, column_name, old_value, new_value, CAST(count(*) AS BIGINT) AS rows
FROM repairs WHERE new_value IS NOT NULL GROUP BY ALL
"""
