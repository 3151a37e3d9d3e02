"""Slowly changing customer and seller attributes (type 2 history).

A history table holds every version of an entity's attributes with a
validity range ``[valid_from, valid_to)`` (``valid_to`` null while current).
``apply_snapshot`` folds a new snapshot into a history: unchanged keys keep
their open version, changed keys get their version closed at the snapshot's
effective time and a new one opened, new keys are opened, and keys missing
from the snapshot stay as they are.  ``attributes_at`` joins facts to the
version valid at each fact's time: an equi-join on the key (a key has few
versions, so a hot key only replicates a handful of rows) followed by the
range condition.

``customer_seller_history`` builds the history from the dated change records.
An entity's first record is valid from the beginning, since its orders may be
older than the record; one without any has its address of the feed throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.operators.addresses import ADDRESS, address_versions, dated_addresses
from bazaar.operators.orders import valid_orders

HISTORY_COLUMNS = ("valid_from", "valid_to", "is_current")


def _same(a: Sequence[Column], b: Sequence[Column]) -> Column:
    out = F.lit(True)
    for x, y in zip(a, b):
        out = out & x.eqNullSafe(y)
    return out


def apply_snapshot(history: DataFrame, snapshot: DataFrame, keys: Sequence[str],
                   attrs: Sequence[str], effective: Column) -> DataFrame:
    """Fold ``snapshot`` (one row per key) into ``history`` as of ``effective``."""
    closed_before = history.where(~F.col("is_current"))
    current = history.where(F.col("is_current")).alias("h")
    snap = snapshot.select(*keys, *attrs).alias("s")
    cond = _same([F.col(f"h.{k}") for k in keys], [F.col(f"s.{k}") for k in keys])
    both = current.join(snap, cond, "full_outer")
    in_h = F.col("h.is_current").isNotNull()
    in_s = F.lit(False)
    for k in keys:
        in_s = in_s | F.col(f"s.{k}").isNotNull()
    same = _same([F.col(f"h.{a}") for a in attrs], [F.col(f"s.{a}") for a in attrs])
    key_cols = [F.coalesce(F.col(f"h.{k}"), F.col(f"s.{k}")).alias(k) for k in keys]
    kept = both.where(in_h & (~in_s | same)).select(
        *key_cols, *[F.col(f"h.{a}").alias(a) for a in attrs],
        F.col("h.valid_from").alias("valid_from"), F.col("h.valid_to").alias("valid_to"),
        F.col("h.is_current").alias("is_current"))
    closing = both.where(in_h & in_s & ~same).select(
        *key_cols, *[F.col(f"h.{a}").alias(a) for a in attrs],
        F.col("h.valid_from").alias("valid_from"), effective.alias("valid_to"),
        F.lit(False).alias("is_current"))
    opening = both.where(in_s & (~in_h | ~same)).select(
        *key_cols, *[F.col(f"s.{a}").alias(a) for a in attrs],
        effective.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"))
    cols = [*keys, *attrs, *HISTORY_COLUMNS]
    return closed_before.select(*cols).unionByName(kept).unionByName(closing) \
        .unionByName(opening)


def attributes_at(facts: DataFrame, history: DataFrame, keys: Sequence[str], ts: str,
                  attrs: Sequence[str]) -> DataFrame:
    """Each fact row with the attributes of the version valid at its time ``ts``."""
    h = history.select(*[F.col(k).alias(f"_h_{k}") for k in keys],
                       *[F.col(a).alias(f"{a}_at_time") for a in attrs],
                       F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_h_{k}"))
    cond = cond & (F.col("_from").isNull() | (F.col(ts) >= F.col("_from"))) \
        & (F.col("_to").isNull() | (F.col(ts) < F.col("_to")))
    return facts.join(h, cond, "left").drop("_from", "_to", *[f"_h_{k}" for k in keys])


def customer_seller_history(customers: DataFrame, sellers: DataFrame, customer_changes: DataFrame,
                            seller_changes: DataFrame) -> DataFrame:
    """One history of customer accounts and sellers, with versions and validity ranges.

    ``customer_unique_id`` is the smallest person id of an account; it has no dates of its own.
    """
    records = dated_addresses(customer_changes, "customer").unionByName(dated_addresses(seller_changes, "seller"))
    dated = address_versions(records).withColumn("valid_from", F.when(F.col("version") > 1, F.col("valid_from")))

    def listed(feed: DataFrame, entity: str, person: Column) -> DataFrame:
        address = F.struct(*(F.col(f"{entity}_{part}").alias(part) for part in ADDRESS))
        return feed.where(F.col(f"{entity}_id").isNotNull()).groupBy(F.col(f"{entity}_id").alias("id")).agg(
            F.min(person).alias("customer_unique_id"), F.min(address).alias("_address")).withColumn("entity", F.lit(entity))

    known = listed(customers, "customer", F.col("customer_unique_id")).unionByName(
        listed(sellers, "seller", F.lit(None).cast("string")))
    undated = F.col("version").isNull()
    return known.join(dated, ["entity", "id"], "left").select(
        "entity", F.col("id").alias("entity_key"), "customer_unique_id",
        *(F.when(undated, F.col(f"_address.{part}")).otherwise(F.col(part)).alias(part) for part in ADDRESS),
        F.coalesce("version", F.lit(1)).alias("version"), "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def orders_with_customer_history(order_headers: DataFrame, customers: DataFrame,
                                 history: DataFrame) -> DataFrame:
    """Valid orders with the account's zip, city and state valid at purchase time."""
    accounts = history.where(F.col("entity") == "customer").select(
        F.col("entity_key").alias("customer_id"), "zip_code_prefix", "city", "state",
        "valid_from", "valid_to")
    orders = valid_orders(order_headers, customers).select(
        "order_id", "customer_id", "order_status", "purchase_ts")
    return attributes_at(orders, accounts, ["customer_id"], "purchase_ts",
                         ["zip_code_prefix", "city", "state"])
