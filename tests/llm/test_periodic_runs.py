"""Periodic runs of words against a search over all periods, in made-up repetitive texts."""

from __future__ import annotations

import random
from fractions import Fraction
from hashlib import sha256

import pytest

from bazaar.llm import periodic_runs


def runs_by_brute_force(words, min_words, repeats):
    runs = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[start + i] == words[start + i + p] for i in range(length - p)) for p in range(1, period))
            if end > start and length >= max(min_words, repeats * period) and not smaller:
                runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repetitive_text(rng):
    """Random words with stretches that repeat, sometimes inside one another."""
    words = []
    while len(words) < rng.choice([0, 10, 60, 150]):
        part = [rng.choice("abé") for _ in range(rng.randint(1, 9))]
        if rng.random() < 0.3:
            part = part * rng.randint(2, 5) + [rng.choice("xy")]
        words += (part * rng.randint(1, 12))[:rng.randint(1, 70)]
    return rng.choice([" ", "\n", " \t "]).join(words)


@pytest.mark.parametrize("min_words,repeats", [(24, 3), (6, 3), (5, 2), (30, 4)])
def test_runs_equal_brute_force(min_words, repeats):
    rng = random.Random(min_words)
    texts = [repetitive_text(rng).encode() for _ in range(150)]
    found = periodic_runs.word_runs(texts, min_words, repeats)
    want = {i: runs for i, text in enumerate(texts) if (runs := runs_by_brute_force(text.split(), min_words, repeats))}
    assert found == want and len(want) > 20


def test_report_of_odd_rows(spark):
    rng = random.Random(9)
    texts = [repetitive_text(rng) for _ in range(30)] + [None, "", " \n ", "a", "la " * 30_000, "a b " * 12, "a b " * 12]
    rows = [(i if i % 7 else None, text, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    want = []
    for doc_id, text, _ in rows:
        words = (text or "").split()
        runs = [(0, 30_000, 1)] if len(words) == 30_000 else runs_by_brute_force(words, 24, 3)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        want.append((doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                     sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest(),
                     sha256(" ".join(w for i, w in enumerate(words) if i not in dropped).encode()).hexdigest()))
    got = periodic_runs.run_report(docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
