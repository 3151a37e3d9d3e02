"""Timestamp parsing, dense keys, global positions, n-tiles and per-group top-k."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from bazaar.functions.keys import assign_dense_keys
from bazaar.functions.ranking import ntile_of, rank_by, top_k_per_group, with_global_position
from bazaar.functions.timestamps import day_key, parse_feed_timestamp
from bazaar.operators.customers import previous_in_sequence


def test_timestamp_texts(spark):
    cases = {
        "2023-03-05 09:00:00": dt.datetime(2023, 3, 5, 9, 0, 0),
        "2023-03-05": dt.datetime(2023, 3, 5),
        "2024-02-29 23:59:59": dt.datetime(2024, 2, 29, 23, 59, 59),
        "2023-02-30 10:15:00": None,
        "2023/03/05 09:00:00": None,
        "05.03.2023 09:00": None,
        "2023-03-05 junk": None,
        "2023-13-01 00:00:00": None,
        "2023-03-05 24:00:00": None,
        "2023-03-05 23:59:60": None,
        " 2023-03-05": None,
        "2023-03-05 ": None,
        "2023-3-5": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_feed_timestamp("t").alias("ts")).collect()}
    assert got == cases
    key = df.where(F.col("t") == "2023-03-05").select(day_key(parse_feed_timestamp("t"))).first()[0]
    assert key == 20230305


def _odd_texts(n: int, seed: int) -> list[tuple]:
    rnd = random.Random(seed)
    # Made-up ids that share prefixes, differ only in case or spacing, or repeat.
    pool = [*("common prefix " + c for c in "abcdef"), "abc", "abd", "ab", "ABC", "abc ", " abc", "é", "é", "😀", "", "z" * 40]
    return [(rnd.choice(pool + [None]), rnd.randint(0, 3)) for _ in range(n)]


def test_dense_keys_match_global_order_and_ignore_partitioning(spark):
    rows = _odd_texts(300, 1)
    df = spark.createDataFrame(rows, "k string, v int").distinct()
    want = sorted(set(rows), key=lambda r: ((r[0] is not None, r[0] or ""), r[1]))
    for parts in (1, 7, 3):
        keyed = assign_dense_keys(df.repartition(parts), ["k", "v"], "key")
        got = [(r["k"], r["v"]) for r in keyed.orderBy("key").collect()]
        keys = [r["key"] for r in keyed.orderBy("key").collect()]
        assert keys == list(range(1, len(want) + 1))
        assert got == want


def test_global_position_and_ntile(spark):
    rnd = random.Random(2)
    rows = [(f"id{i:03d}", rnd.choice([1, 1, 1, 2, 5])) for i in range(101)]
    df = spark.createDataFrame(rows, "id string, v int")
    pos = with_global_position(df, [F.col("v").desc(), F.col("id").asc()], "p", total="n", ranges=5)
    pos = pos.withColumn("tile", ntile_of(F.col("p"), F.col("n"), 5))
    ref = df.withColumn("tile_ref", F.ntile(5).over(Window.orderBy(F.col("v").desc(), "id"))) \
        .withColumn("p_ref", F.row_number().over(Window.orderBy(F.col("v").desc(), "id")))
    joined = pos.join(ref, ["id", "v"]).collect()
    assert len(joined) == 101
    assert all(r["p"] == r["p_ref"] and r["tile"] == r["tile_ref"] for r in joined)


def test_rank_by_shares_ranks_on_ties(spark):
    rows = [("a", 5), ("b", 7), ("c", 5), ("d", 1), ("e", 7), ("f", None)]
    df = spark.createDataFrame(rows, "s string, v int")
    got = {r["s"]: r["r"] for r in rank_by(df, "v", "s", "r").collect()}
    assert got == {"b": 1, "e": 1, "a": 3, "c": 3, "d": 5, "f": 6}


def test_top_k_per_group_equals_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["g1", "g2", "g3"]), f"p{i}", rnd.randint(0, 9)) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, p string, s int")
    got = top_k_per_group(df, ["g"], [F.col("s").desc(), F.col("p").asc()], 3, "rank", "p",
                          spread=8).collect()
    want = []
    for g in ("g1", "g2", "g3"):
        best = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:3]
        want += [(g, r[1], i + 1) for i, r in enumerate(best)]
    assert sorted((r["g"], r["p"], r["rank"]) for r in got) == sorted(want)


def test_previous_in_sequence_equals_sorted_lag(spark):
    rnd = random.Random(4)
    base = dt.datetime(2023, 1, 1)
    rows = []
    for i in range(250):
        person = rnd.choice(["hot", "hot", "hot", "a", "b"])
        ts = base + dt.timedelta(minutes=rnd.randint(0, 60 * 72))
        rows.append((person, f"o{i:03d}", ts))
    rows.append(("hot", "o999", rows[0][2]))  # same instant as another order
    df = spark.createDataFrame(rows, "who string, oid string, ts timestamp_ntz")
    got = {(r["who"], r["oid"]): r["prev_oid"] for r in
           previous_in_sequence(df, "who", "ts", "oid").collect()}
    want = {}
    for who in {r[0] for r in rows}:
        seq = sorted([r for r in rows if r[0] == who], key=lambda r: (r[2], r[1]))
        for prev, cur in zip([None] + seq[:-1], seq):
            want[(who, cur[1])] = prev[1] if prev else None
    assert got == want


def test_basket_pairs_with_large_baskets_equal_brute_force(spark):
    import itertools
    from bazaar.operators.sales import basket_product_pairs
    from bazaar.schemas import FEED_SCHEMAS
    rnd = random.Random(5)
    rows = []
    for o in range(60):
        size = rnd.choice([1, 2, 3, 3, 4, 12]) if o else 500
        for j, p in enumerate(rnd.sample(range(20 if o else 600), size)):
            rows.append((f"o{o:02d}", j + 1, f"p{p:02d}"))
    rows += [("o00", 99, "p00"), ("o00", 99, "p00")]  # repeated line
    items = spark.createDataFrame(
        [(o, i, p, "s", "2023-01-01", None, None) for o, i, p in rows], FEED_SCHEMAS["order_items"])
    baskets: dict = {}
    for o, _, p in rows:
        baskets.setdefault(o, set()).add(p)
    counts: dict = {}
    for prods in baskets.values():
        for a, b in itertools.combinations(sorted(prods), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    for n in (10, 300):
        want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
        got = [((r["product_a"], r["product_b"]), r["orders"])
               for r in basket_product_pairs(items, n=n).collect()]
        assert got == want
