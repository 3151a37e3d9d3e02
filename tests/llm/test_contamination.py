"""Benchmark passages in texts against brute force over made-up rows."""

from __future__ import annotations

import random
import re

import pytest

from bazaar.llm import contamination

WIDTH = 4
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return WORD.findall(lowered)


@pytest.fixture(scope="module")
def items():
    """Made-up benchmark items, short, repeated and without words."""
    rng = random.Random(3)
    listed = [(i, " ".join(rng.choice("abcdeé") for _ in range(rng.choice([2, 3, 4, 9])))) for i in range(12)]
    return [*listed, (12, listed[0][1]), (13, None), (14, " ,. "), (15, "Zz"), (100, listed[3][1].upper())]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    rows = [(i, rng.choice(["", " (", "\n"]) + rng.choice([" ", ", ", "--"]).join(
        rng.choice("abcdeéABfgh") for _ in range(rng.choice([1, 5, 30, 200])))) for i in range(40)]
    return [*rows, (40, None), (41, ""), (42, "?!"), (43, "q zZ q"), (43, "q zZ q"), (None, "q"), (44, "q " * 5000)]


def covered(text, items):
    """Numbers of the hit words, and the ids of the items found."""
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        wanted = words_of(item_text)
        for start in range(max(1, len(wanted) - WIDTH + 1) if wanted else 0):
            window = wanted[start:start + WIDTH]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return hit, sorted(found)


@pytest.mark.parametrize("at_once", [500_000, 7])
def test_hits_equal_brute_force(spark, items, texts, monkeypatch, at_once):
    monkeypatch.setattr(contamination, "BROADCAST_WINDOWS", at_once)
    docs = spark.createDataFrame([(*row, "clash") for row in texts], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    want = []
    for doc_id, text in texts:
        hit, found = covered(text, items)
        want.append((doc_id, len(words_of(text)), len(hit), len(found), found, bool(hit)))
    got = contamination.contamination(spark, docs, benchmark, WIDTH).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert {row[5] for row in want} == {True, False}


def test_spans_or_documents_are_removed(spark, items, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    cut = contamination.remove_contamination(spark, docs, benchmark, WIDTH).collect()
    want = []
    for doc_id, text in texts:
        hit, _ = covered(text, items)
        left = [word for i, word in enumerate(words_of(text)) if i not in hit]
        want.append((doc_id, left if hit else text))
    hits = {row[0] for row, (_, left) in zip(texts, want) if isinstance(left, list)}
    assert sorted(((r[0], words_of(r[1]) if r[0] in hits else r[1]) for r in cut), key=str) == sorted(want, key=str)
    kept = contamination.remove_contamination(spark, docs, benchmark, WIDTH, whole_documents=True).collect()
    assert sorted(map(tuple, kept), key=str) == sorted((row for row in texts if row[0] not in hits), key=str)


def test_empty_tables(spark, items, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    assert contamination.contamination(spark, docs.limit(0), benchmark).count() == 0
    clean = contamination.contamination(spark, docs, benchmark.limit(0)).collect()
    assert len(clean) == len(texts) and not any(row["contaminated"] for row in clean)
