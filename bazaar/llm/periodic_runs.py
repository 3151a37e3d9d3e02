"""Periodic runs of words in texts, found by uniting suffix classes by decreasing common prefixes."""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from fractions import Fraction
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from bazaar.llm.texts import encoded, mix, split_words, text_blocks

#: A run has so many words, and so many repeats of its period, at least.
MIN_WORDS = 24
MIN_REPEATS = 3
#: Text handled at once inside a task.
BLOCK_BYTES = 4 << 20

Run = tuple[int, int, int]


def texts_with_repeats(ids: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Numbers of the texts that may hold the same ``width`` words twice; width is a power of two."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    if len(ids) < width:
        return text[:0]
    hashes = mix(ids.astype(np.uint64) + np.uint64(1))
    step = 1
    while step < width:
        hashes = mix(hashes[:-step] * np.uint64(3) + hashes[step:])
        step *= 2
    inside = text[:len(hashes)] == text[width - 1:]
    text = text[:len(hashes)][inside]
    hashes = mix(hashes[inside] + text.astype(np.uint64))
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    return np.unique(text[order[1:][same]])


def suffix_neighbours(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in suffix order, and how many symbols each one's suffix shares with the one before.

    Only positions that share ``least`` symbols or more with another are listed.  ``symbols`` must
    end with a symbol that occurs once.  Classes of equal stretches are split by what follows them,
    over twice the length each time; the ranks of each length then give the common prefixes.
    """
    _, classes, sizes = np.unique(symbols, return_inverse=True, return_counts=True)
    rank = (np.cumsum(sizes) - sizes)[classes]
    levels = [rank.astype(np.int32)]
    active = np.flatnonzero(sizes[classes] > 1)
    listed = active
    while len(active):
        step = 1 << len(levels) - 1
        if step <= least:
            listed = active
        keys = rank[active] * len(symbols) + rank[active + step]
        order = np.argsort(keys)
        active, keys = active[order], keys[order]
        old = keys // len(symbols)
        first = np.maximum.accumulate(np.where(np.diff(keys, prepend=-1) != 0, np.arange(len(keys)), 0))
        before = np.maximum.accumulate(np.where(np.diff(old, prepend=-1) != 0, np.arange(len(keys)), 0))
        rank = rank.copy()
        rank[active] = old + first - before
        levels.append(rank.astype(np.int32))
        alone = np.bincount(first, minlength=len(keys))[first] == 1
        active = np.sort(active[~alone])
    order = listed[np.argsort(rank[listed])]
    left, right = order[:-1].copy(), order[1:].copy()
    for level in range(len(levels) - 1, -1, -1):
        equal = levels[level][left] == levels[level][right]
        left += equal << level
        right += equal << level
    return order, np.concatenate([[0], left - order[:-1]])


def periodic_stretches(order: np.ndarray, common: np.ndarray, least: int, repeats: int) -> dict[tuple[int, int], int]:
    """Start of every run by its end and period, from suffixes in order and their common prefixes.

    Suffix classes are united by decreasing common prefix, each an ordered set of positions, the
    smaller into the larger.  Two positions that become neighbours then share exactly that many
    words; if they are near enough, the words between them repeat up to the end of what they share.
    The leftmost such pair of a run shares most, so it comes first.
    """
    runs: dict[tuple[int, int], int] = {}
    edges = np.flatnonzero(common >= least)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    parent = list(range(len(order)))
    members = [[position] for position in order.tolist()]

    def root(item: int) -> int:
        while parent[item] != item:
            parent[item] = item = parent[parent[item]]
        return item

    for edge, shared in zip(edges.tolist(), common[edges].tolist()):
        small, large = root(edge - 1), root(edge)
        if len(members[small]) > len(members[large]):
            small, large = large, small
        parent[small] = large
        added, kept = members[small], members[large]
        members[small] = []
        reach = shared // (repeats - 1)
        last = -1
        for number, position in enumerate(added, 1):
            at = bisect(kept, position)
            if at and last < kept[at - 1] and position - kept[at - 1] <= reach:
                runs.setdefault((position + shared, position - kept[at - 1]), kept[at - 1])
            if at < len(kept) and kept[at] - position <= reach and (number == len(added) or added[number] > kept[at]):
                runs.setdefault((kept[at] + shared, kept[at] - position), position)
            last = position
        for position in added:
            insort(kept, position)
    return runs


def word_runs(texts: list[bytes], min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> dict[int, list[Run]]:
    """Runs ``(start, length, period)`` of the texts that have any, by start and then period."""
    bounds, ids, words = split_words(texts, lower=False)
    # The first words of a run return one period later, so a run shares this many words with itself.
    least = max(1, -(-min_words * (repeats - 1) // repeats))
    chosen = texts_with_repeats(ids, bounds, 1 << least.bit_length() - 1)
    if not len(chosen):
        return {}
    # Words count as different in different texts, and each text ends with a symbol of its own.
    sizes = bounds[chosen + 1] - bounds[chosen]
    starts = np.cumsum(sizes + 1) - sizes - 1
    owner = np.repeat(np.arange(len(chosen)), sizes + 1)
    place = np.arange(len(owner)) - starts[owner]
    ends = place == sizes[owner]
    symbols = owner * (len(words) + 1) + np.where(ends, len(words), ids[np.where(ends, 0, bounds[chosen][owner] + place)])
    order, common = suffix_neighbours(symbols, least)
    found: dict[int, list[Run]] = {}
    for (end, period), start in periodic_stretches(order, common, least, repeats).items():
        if end - start >= max(min_words, repeats * period):
            text = owner[start]
            found.setdefault(int(chosen[text]), []).append((int(start - starts[text]), end - start, period))
    return {text: sorted(runs, key=lambda run: (run[0], run[2])) for text, runs in found.items()}


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that repeat the first period of a run."""
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return list(compress(words, np.cumsum(depth[:-1]) == 0))


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> DataFrame:
    """Stretches of words in every whole text that repeat with a period.

    Words stand between ASCII white space.  A run has a smallest period, ``repeats`` of it and
    ``min_words`` words at least, and can't be extended.  Returns ``doc_id``, ``runs`` (start,
    length and period in words), ``strongest`` (the run with the most repeats, then the first, then
    the shortest period; null without runs) and ``collapsed`` (the text's words joined by spaces,
    with one period of every run).  A null text is empty.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes=BLOCK_BYTES):
            texts = encoded(block.column("text"))
            found = word_runs(texts, min_words, repeats)
            runs = [found.get(i, []) for i in range(len(texts))]
            best = [min(each, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None) for each in runs]
            left = [b" ".join(collapse(text.split(), each) if each else text.split()) for text, each in zip(texts, runs)]
            named = [[dict(zip(("start", "length", "period"), r)) for r in each] for each in runs]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(named, pa.list_(run)),
                 pa.array([r and dict(zip(("start", "length", "period"), r)) for r in best], run),
                 pa.array(left, pa.binary()).cast(pa.string(), safe=False)],
                ["doc_id", "runs", "strongest", "collapsed"])

    fields = "struct<start: long, length: long, period: long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, f"doc_id long, runs array<{fields}>, strongest {fields}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    strongest = F.col("strongest")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return find_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.floor(1000 * strongest["length"] / strongest["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
