"""Texts as sequences of repeating stretches, so that a tokenizer sees each distinct one once."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Stretches that are encoded in one call.
_AT_ONCE = 256
#: ASCII characters that some pattern engine counts as white space.
_BLANK = np.zeros(256, bool)
_BLANK[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = True
#: White space beyond ASCII, as code points.
_WIDE_BLANKS = (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)


class ByteTokenizer:
    """A byte-level tokenizer and the bytes of its tokens.

    Unless ``special``, the names of special tokens are plain text where a text has them.
    """

    def __init__(self, path: str, special: bool = True):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        # Printable characters stand for themselves, the other bytes in turn for those from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [byte for byte in range(256) if byte not in plain]
        byte_of = {chr(code): code for code in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}
        count = self.tokenizer.get_vocab_size()
        self.content = pa.array([bytes(byte_of.get(c, 0) for c in self.tokenizer.id_to_token(i)) for i in range(count)])

    def encode(self, stretches: list[str]) -> list[list[int]]:
        return [coded.ids for coded in self.tokenizer.encode_batch_fast(stretches, add_special_tokens=False)]


def _after_wide_blank(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the character before each place is white space of two or three bytes."""
    last = sum(data[np.maximum(places - back, 0)].astype(np.int64) << 8 * (back - 1) for back in (1, 2, 3))
    found = np.zeros(len(places), bool)
    for blank in map(chr, _WIDE_BLANKS):
        code = blank.encode()
        found |= last & ((1 << 8 * len(code)) - 1) == int.from_bytes(code, "big")
    return found


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in turn, and the bounds of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(content or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def cut_stretches(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Cut every text before each space that follows a character other than white space.

    There a byte-pair tokenizer whose tokens have spaces only in front ends a token, whatever
    stands around, so the stretches encode independently.  Returns ``(bounds, ids, stretches)``:
    text i is the joined ``stretches[ids[bounds[i]:bounds[i + 1]]]``.  A null text has none.
    """
    data, offsets = _bytes_of(pc.fill_null(texts, ""))
    first = np.zeros(len(data) + 1, bool)
    first[1:-1] = (data[1:] == 32) & ~_BLANK[data[:-1]]
    wide = np.flatnonzero(first[1:-1] & (data[:-1] > 127)) + 1
    first[wide[_after_wide_blank(data, wide)]] = False
    first[offsets] = True
    first[-1] = True
    starts = np.flatnonzero(first)
    coded = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
    coded = coded.dictionary_encode()
    return np.searchsorted(starts, offsets), coded.indices.to_numpy(), coded.dictionary


def joined(values: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices ``values[bounds[i]:bounds[i + 1]]`` of all chosen i in turn, and where each one starts and ends."""
    sizes = np.diff(bounds)[chosen]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(ends[-1]) + np.repeat(bounds[chosen] - ends[:-1], sizes)], ends


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in turn, and the bounds of each list."""
    bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))])
    return np.fromiter(chain.from_iterable(lists), np.int64, bounds[-1]), bounds


def join_slices(values: pa.Array, bounds: np.ndarray, separator: str = "") -> pa.Array:
    """The joined strings ``values[bounds[i]:bounds[i + 1]]`` for each i."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values), pa.scalar(separator).cast(values.type))


def encode_stretches(stretches: pa.Array, encode: Callable[[list[str]], list[list[int]]],
                     content: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of distinct stretches in turn, and the bounds of each one.

    ``content`` has the bytes of every id.  Calls cost more than tokens, so stretches from one
    space to the next are encoded many at once and told apart by the bytes of their tokens.  Where
    the tokens don't give the bytes back, and for all other stretches, each is encoded alone.
    """
    data, offsets = _bytes_of(stretches)
    last = data[offsets[1:] - 1]
    alone = (data[offsets[:-1]] != 32) | _BLANK[last]
    wide = np.flatnonzero(last > 127)
    alone[wide[_after_wide_blank(data, offsets[1:][wide])]] = True

    many = np.flatnonzero(~alone)
    edges = np.append(np.arange(0, len(many), _AT_ONCE), len(many))
    together = join_slices(stretches.cast(pa.binary()).take(pa.array(many)), edges)
    ids, bounds = flat(encode(together.cast(pa.string()).to_pylist()))
    whole = pc.equal(join_slices(content.take(pa.array(ids)), bounds), together).to_numpy(zero_copy_only=False)
    ids = ids[np.repeat(whole, np.diff(bounds))]
    back = np.repeat(whole, np.diff(edges))
    alone[many[~back]] = True
    many = many[back]
    token_ends = np.cumsum(pc.binary_length(content).to_numpy()[ids], dtype=np.int64)
    ends = np.searchsorted(token_ends, np.cumsum(np.diff(offsets)[many])) + 1

    few = np.flatnonzero(alone)
    others, other_bounds = flat(encode(stretches.take(pa.array(few)).cast(pa.string()).to_pylist()))
    order = np.empty(len(stretches), np.int64)
    order[np.concatenate([many, few])] = np.arange(len(stretches))
    return joined(np.concatenate([ids, others]), np.concatenate([[0], ends, len(ids) + other_bounds[1:]]), order)
