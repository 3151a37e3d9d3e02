"""Deduplication and parent checks that move keys, not rows."""

from __future__ import annotations
from bazaar.operators.warehouse import quarantine_feeds
from bazaar.plans.yearly_loads import orders_with_children
from bazaar.sources.feeds import read_feeds


def shuffles(frame) -> int:
    """Shuffles in the plan of ``frame``, those of broadcasts not counted."""
    return frame._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_orders_are_staged_by_year_without_a_shuffle_of_their_own(spark, small_dir):
    orders = orders_with_children(read_feeds(spark, small_dir))["orders"]
    # Only the few rows of repeated orders are brought together.
    assert shuffles(orders) == 1


def test_clean_rows_are_read_from_the_feeds(spark, small_dir):
    feeds = read_feeds(spark, small_dir)
    clean, _ = quarantine_feeds(feeds)
    # A copy of the rows would have no such file behind it.
    assert all(set(feeds[name].inputFiles()) <= set(rows.inputFiles()) for name, rows in clean.items())
