"""Streaming jobs: a stop and restart over a growing feed gives the batch answer."""

from __future__ import annotations

import glob
import os
import shutil

from bazaar.sources.feeds import read_feeds
from bazaar.streaming import orders as streams
from helpers import duckdb_rows, normalized


def _copy_parts(staged, target, start, stop):
    """Make files ``start:stop`` of a staged feed arrive in ``target``."""
    os.makedirs(target, exist_ok=True)
    for path in sorted(glob.glob(f"{staged}/part-*.parquet"))[start:stop]:
        shutil.copy(path, target)


def _grow(spark, odd_dir, tmp_path, feeds, first, total=4):
    """Split each feed into ``total`` files; the first ``first`` have arrived."""
    live = tmp_path / "live"
    staged = {}
    for feed in feeds:
        staged[feed] = str(tmp_path / f"staged_{feed}")
        read_feeds(spark, odd_dir)[feed].repartition(total).write.parquet(staged[feed])
        _copy_parts(staged[feed], str(live / f"{feed}.parquet"), 0, first)
    return str(live), staged


def test_orders_to_warehouse_resumes_without_loss_or_repeats(spark, odd_dir, tmp_path):
    live, staged = _grow(spark, odd_dir, tmp_path, ["order_headers"], 2)
    state = str(tmp_path / "state")
    streams.stream_orders_to_warehouse(spark, live, state)
    _copy_parts(staged["order_headers"], f"{live}/order_headers.parquet", 2, 4)
    got = streams.stream_orders_to_warehouse(spark, live, state)
    want = duckdb_rows(odd_dir, streams.STREAM_ORDERS_TO_WAREHOUSE_SQL)
    assert normalized(got.collect()) == normalized(want)


def test_hourly_volume_updates_late_hours_after_restart(spark, odd_dir, tmp_path):
    live, staged = _grow(spark, odd_dir, tmp_path, ["order_headers"], 1)
    state = str(tmp_path / "state")
    streams.stream_hourly_order_volume(spark, live, state)
    _copy_parts(staged["order_headers"], f"{live}/order_headers.parquet", 1, 4)
    got = streams.stream_hourly_order_volume(spark, live, state)
    want = duckdb_rows(odd_dir, streams.STREAM_HOURLY_ORDER_VOLUME_SQL)
    assert normalized(got.collect()) == normalized(want)


def test_daily_revenue_matches_payments_arriving_first(spark, odd_dir, tmp_path):
    live = tmp_path / "live"
    staged = {}
    for feed in ("order_headers", "order_payments"):
        staged[feed] = str(tmp_path / f"staged_{feed}")
        read_feeds(spark, odd_dir)[feed].repartition(4).write.parquet(staged[feed])
    read_feeds(spark, odd_dir)["customers"].write.parquet(str(live / "customers.parquet"))
    # All payments arrive before half of the orders.
    _copy_parts(staged["order_payments"], str(live / "order_payments.parquet"), 0, 4)
    _copy_parts(staged["order_headers"], str(live / "order_headers.parquet"), 0, 2)
    state = str(tmp_path / "state")
    streams.stream_daily_revenue(spark, str(live), state)
    _copy_parts(staged["order_headers"], str(live / "order_headers.parquet"), 2, 4)
    got = streams.stream_daily_revenue(spark, str(live), state)
    want = duckdb_rows(odd_dir, streams.STREAM_DAILY_REVENUE_SQL)
    assert normalized(got.collect()) == normalized(want)


def test_sessions_merge_across_late_rows(spark, odd_dir, tmp_path):
    live, staged = _grow(spark, odd_dir, tmp_path, ["order_headers"], 3)
    state = str(tmp_path / "state")
    streams.stream_customer_order_sessions(spark, live, state)
    _copy_parts(staged["order_headers"], f"{live}/order_headers.parquet", 3, 4)
    got = streams.stream_customer_order_sessions(spark, live, state)
    want = duckdb_rows(odd_dir, streams.STREAM_CUSTOMER_ORDER_SESSIONS_SQL)
    assert normalized(got.collect()) == normalized(want)
