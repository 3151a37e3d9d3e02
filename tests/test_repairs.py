"""Repaired feeds: equal to DuckDB's report, stable when repaired again, and right on hand-made rows."""

from __future__ import annotations

import pytest

from bazaar.operators import repairs
from bazaar.plans import cleaning
from bazaar.schemas import FEED_SCHEMAS
from bazaar.sources.feeds import feeds_from_frames, read_changes, read_feeds
from helpers import duckdb_rows, normalized


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_and_second_repair(spark, request, tmp_path, folder):
    path = request.getfixturevalue(folder)
    report = cleaning.repair_feeds_to(spark, path, str(tmp_path))
    got = report.select("feed", "id", "column_name", "old_value", "new_value", "rows").collect()
    assert got and normalized(got) == normalized(duckdb_rows(path, repairs.REPAIR_FEEDS_SQL))
    feeds = {name: spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in repairs.REPAIRED_FEEDS}
    before = read_feeds(spark, path)
    for name, feed in feeds.items():
        assert feed.columns == before[name].columns and feed.count() == before[name].count()
    again = repairs.repaired_feeds({**feeds, "category_translation": before["category_translation"]},
                                   read_changes(spark, path, "customer"), read_changes(spark, path, "seller"))
    assert repairs.repair_report(again).count() == 0


def test_timestamps_of_both_forms(spark):
    texts = {"2023/03/05 09:00:01": "2023-03-05 09:00:01", "05.03.2023 09:00": "2023-03-05 09:00:00",
             "2023/02/30 09:00:00": None, "31.04.2023 09:00": None, "05.03.2023 24:00": None, "05.03.2023 09:00\n": None,
             "2023-03-05 09:00:00": None, "2023/03/05": None, "": None, None: None}
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert dict(frame.select("t", repairs.standard_timestamp("t")).collect()) == texts


def test_categories_with_one_matching_name(spark):
    made_up = feeds_from_frames({
        "products": spark.createDataFrame([(str(i), c, *[None] * 7) for i, c in enumerate(
            ["Toys", " toys ", "toys", "BOOKS", "unknown", None])], FEED_SCHEMAS["products"]),
        "category_translation": spark.createDataFrame(
            [("toys", "a"), ("toys", "a"), ("books", "b"), ("Books", "b"), (None, "c")], FEED_SCHEMAS["category_translation"])})
    got = repairs.repair_categories(made_up["products"], made_up["category_translation"]).orderBy("product_id").collect()
    assert [r["product_category_name"] for r in got] == ["toys", "toys", "toys", "BOOKS", "unknown", None]
    assert [len(r["repairs"]) for r in got] == [1, 1, 0, 0, 0, 0]


def test_addresses_from_the_latest_record(spark):
    sellers = spark.createDataFrame([
        ("a", None, "Rome", ""), ("b", None, "Rome", "XX"), ("c", None, None, None), ("d", "1", "Rome", None), ("e", None, "x", "y")],
        FEED_SCHEMAS["sellers"])
    changes = spark.createDataFrame([
        ("a", "00001", "Rome", "AA", "2023-01-01 00:00:00"), ("a", "00002", "Oslo", "BB", "2022-01-01 00:00:00"),
        ("a", "00003", "Oslo", "CC", "2024-02-30 00:00:00"), ("a", "00004", "Oslo", "DD", "2024-02-20"),
        ("b", "00001", "Rome", "AA", "2023-01-01 00:00:00"), ("c", "00001", "", None, "2023-01-01 00:00:00"),
        ("d", None, "Rome", "AA", "2023-01-01 00:00:00")],
        "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string, changed_at string")
    got = repairs.repair_addresses(sellers, changes, "seller").drop("repairs").collect()
    assert sorted(map(tuple, got)) == [("a", "00001", "Rome", "AA"), ("b", None, "Rome", "XX"), ("c", "00001", None, None),
                                       ("d", "1", "Rome", "AA"), ("e", None, "x", "y")]
