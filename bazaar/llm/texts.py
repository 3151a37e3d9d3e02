"""Word handling shared by the text operators, vectorised over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text handled at once inside a task.  A longer single text is still handled whole.
BLOCK_BYTES = 8 << 20


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``block_bytes`` of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + block_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def encoded(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text; a null text is empty."""
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def split_words(texts: list[bytes], lower: bool = True) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Words between ASCII white space, with A-Z lower-cased unless ``lower`` is false.

    Returns ``(bounds, ids, words)``: text i holds the words ``ids[bounds[i]:bounds[i + 1]]``,
    which index the distinct ``words``.
    """
    tokens: list[bytes] = []
    bounds = np.zeros(len(texts) + 1, np.int64)
    for i, text in enumerate(texts):
        tokens += (text.lower() if lower else text).split()
        bounds[i + 1] = len(tokens)
    coded = pa.array(tokens, pa.binary()).dictionary_encode()
    return bounds, coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each slice ``values[bounds[i]:bounds[i + 1]]``, 0 for an empty slice."""
    totals = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return totals[bounds[1:]] - totals[bounds[:-1]]


def complete_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole runs of equal keys, from batches sorted by that key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1].as_py()
        if held and held[-1].column(key)[-1].as_py() == last and keys[0].as_py() == last:
            held.append(batch)
            continue
        start = pc.index(keys, keys[-1]).as_py()
        yield pa.Table.from_batches([*held, batch.slice(0, start)], batch.schema)
        held = [batch.slice(start)]
    if held:
        yield pa.Table.from_batches(held)
