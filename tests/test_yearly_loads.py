"""Yearly loads: lasting keys, and nothing stored twice."""

from __future__ import annotations

import pytest

from bazaar.plans import yearly_loads
from bazaar.session import unique_suffix
from bazaar.sources.feeds import read_feeds
from helpers import duckdb_rows, normalized


def test_keys_last_and_a_stopped_load_is_done_again(spark, odd_dir, monkeypatch):
    db, name = "test_years", f"years_{unique_suffix().replace('-', '_')}"
    feeds = read_feeds(spark, odd_dir)
    publish = yearly_loads.publish_folder
    published = []

    def stop_at_second(*args):
        if len(published) == 1:
            raise RuntimeError("stopped before the second load counts")
        published.append(args)
        publish(*args)

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(yearly_loads, "publish_folder", stop_at_second)
        yearly_loads.load_orders_by_year(spark, feeds, db, name)
    first = yearly_loads.LoadedYears(spark, db, name)
    assert len(first.folders) == 1
    early = set(map(tuple, first.read("keys", yearly_loads.KEYS).collect()))
    for _ in range(2):
        loaded = yearly_loads.load_orders_by_year(spark, feeds, db, name)
        keys = loaded.read("keys", yearly_loads.KEYS).collect()
        assert early < set(map(tuple, keys))
        assert normalized(keys) == normalized(duckdb_rows(odd_dir, yearly_loads.YEARLY_KEYS_SQL))
    orders = loaded.read("orders")
    named = orders.join(loaded.read("keys", yearly_loads.KEYS).where("entity = 'customer'").selectExpr(
        "id", "surrogate_key AS customer_key"), "customer_key")
    want = {(r["order_id"], r["customer_id"]) for r in feeds["order_headers"].collect()}
    got = [(r["order_id"], r["id"]) for r in named.collect()]
    assert len(got) == len(set(got)) == orders.count() and set(got) < want
