"""Address histories and revenue by the buyers' state at the time."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from bazaar.operators.addresses import REVENUE_BY_STATE_RESTATED_SQL, address_versions, dated_addresses
from bazaar.plans.address_history import fold_address_changes, revenue_by_state_restated
from helpers import duckdb_rows, normalized


def _records(spark, rows):
    return dated_addresses(spark.createDataFrame(rows, "seller_id string, seller_zip_code_prefix string, "
                                                 "seller_city string, seller_state string, changed_at string"), "seller")


def _made_up_changes(count, seed):
    rng = random.Random(seed)
    rows = {(f"s{rng.randrange(5)}", rng.randrange(28)): (None, rng.choice(["A", "B", None]), "X") for _ in range(count)}
    return [(who, *address, f"2023-01-{day + 1:02d} 10:00:00") for (who, day), address in rows.items()]


def test_versions_start_where_the_address_changes(spark):
    rows = _made_up_changes(80, 1)
    want, last = [], {}
    for who, *address, at in sorted(rows, key=lambda r: (r[0], r[4])):
        if last.get(who) != address:
            want.append((who, address[1], at))
        last[who] = address
    bad = [("s1", "1", "Nowhere", "Q", text) for text in ("2023-02-30 10:00:00", "2023-01-01", None)]
    got = address_versions(_records(spark, rows + rows[:9] + bad)).orderBy("id", "version").collect()
    assert [(r["id"], r["city"], str(r["valid_from"])) for r in got] == want
    for one, following in zip(got, got[1:]):
        assert one["valid_to"] == (following["valid_from"] if one["id"] == following["id"] else None)


def test_batches_in_time_order_give_the_history_of_all(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS test_addresses")
    rows = sorted(_made_up_changes(60, 2), key=lambda r: r[4])
    whole = sorted(map(str, address_versions(_records(spark, rows)).collect()))
    for batch in (rows[:20], rows[20:45], rows[45:], rows[45:]):
        history = fold_address_changes(spark, _records(spark, batch), "test_addresses.history")
    assert sorted(map(str, history.collect())) == whole


def test_restated_revenue_matches_duckdb(spark, small_dir):
    result = revenue_by_state_restated(spark, small_dir)
    assert normalized(result.collect()) == normalized(duckdb_rows(small_dir, REVENUE_BY_STATE_RESTATED_SQL))
    totals = result.groupBy("year").agg(F.sum("revenue_then").alias("a"), F.sum("revenue_now").alias("b")).collect()
    assert all(r["a"] == r["b"] for r in totals)
