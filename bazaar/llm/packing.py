"""Packing documents into training sequences by vector best fit."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from bazaar.llm.scratch import Scratch
from bazaar.llm.stretches import ByteTokenizer, cut_stretches, encode_stretches, joined
from bazaar.llm.texts import text_blocks

SEQUENCE_TOKENS = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

#: Pieces packed together by one task.  Each such group leaves at most a few sequences unfilled.
GROUP_PIECES = 20_000
#: Weights of the token, document-count and attention-cost capacities when bins are compared.
WEIGHTS = (1.0, 1e-3, 1e-3)

#: Text handled at once inside a task.
BLOCK_BYTES = 4 << 20


def token_pieces(docs: DataFrame, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, end each with id 2, and cut those longer than ``tokens``.

    Returns per piece ``doc_id``, ``row_id`` (tells rows with equal ids apart), ``piece`` (from 0),
    ``start`` (ids of the document before it), ``length``, ``ids_crc32`` (over little-endian 32-bit
    ids) and, on request, ``ids``.  All pieces of a cut document are full, but for the first.  A
    null text is empty and yields one piece.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = ByteTokenizer(tokenizer_path)
        for block in text_blocks(batches, block_bytes=BLOCK_BYTES):
            bounds, chosen, distinct = cut_stretches(block.column("text"))
            ids, id_bounds = encode_stretches(distinct, tokenizer.encode, tokenizer.content)
            # The end id is one more stretch, which every document has last.
            ids, ends = joined(np.append(ids, END_ID).astype("<u4"), np.append(id_bounds, len(ids) + 1),
                               np.insert(chosen, bounds[1:], len(distinct)))
            first_id = ends[bounds + np.arange(len(bounds))]
            total = np.diff(first_id)
            first_length = (total - 1) % tokens + 1
            pieces = (total - first_length) // tokens + 1
            row = np.repeat(np.arange(block.num_rows), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            stop = first_length[row] + piece * tokens
            start = np.where(piece == 0, 0, stop - tokens)
            edges = np.append(first_id[row] + start, first_id[-1])
            content = memoryview(ids.tobytes())
            checksums = [zlib.crc32(content[4 * a:4 * b]) for a, b in zip(edges.tolist(), edges[1:].tolist())]
            places = pa.array(row)
            columns = {
                "doc_id": block.column("doc_id").take(places), "row_id": block.column("row_id").take(places),
                "piece": pa.array(piece.astype(np.int32)), "start": pa.array(start), "length": pa.array(stop - start),
                "ids_crc32": pa.array(checksums, pa.int64())}
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids.view("<i4")))
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, row_id long, piece int, start long, length long, ids_crc32 long"
    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row_id"), "text")
    return rows.mapInArrow(cut, schema + (", ids array<int>" if with_ids else ""))


def best_fit(lengths: np.ndarray, tokens: int, documents: int, cost: int,
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece, longest pieces first.

    A piece needs its length, one document and its length squared (attention cost) of a bin's
    residual capacities.  Among the bins that have all three, ``norm`` takes the one with the
    smallest weighted norm of what would remain, ``dot`` the one whose residual has the largest
    weighted dot product with the need.  If none has, a new bin is opened.
    """
    whole = np.array([tokens, documents, cost], np.float64)
    weights = np.array(WEIGHTS)
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    residual = np.empty((3, len(lengths)))
    names = np.empty(len(lengths), np.int64)
    open_bins = opened = 0
    shortest = lengths.min() if len(lengths) else 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2])
        left = residual[:, :open_bins]
        fits = np.flatnonzero((left[0] >= need[0]) & (left[1] >= 1) & (left[2] >= need[2]))
        if len(fits):
            share = left[:, fits] / whole[:, None]
            part = (need / whole)[:, None]
            if rule == "dot":
                chosen = fits[np.argmax(weights @ (share * part))]
            else:
                chosen = fits[np.argmin(weights @ (share - part) ** 2)]
        else:
            chosen = open_bins
            residual[:, chosen] = whole
            names[chosen] = opened
            open_bins += 1
            opened += 1
        bins[i] = names[chosen]
        offsets[i] = tokens - residual[0, chosen]
        residual[:, chosen] -= need
        if residual[0, chosen] < shortest or residual[1, chosen] < 1:
            open_bins -= 1
            residual[:, chosen] = residual[:, open_bins]
            names[chosen] = names[open_bins]
    return bins, offsets


def pack_pieces(spark: SparkSession, pieces: DataFrame, tokens: int = SEQUENCE_TOKENS,
                documents: int | None = None, cost: int | None = None, rule: str = "norm") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``tokens``.

    Pieces are dealt evenly into groups of about 20,000 by their position in the stored table,
    whatever their keys, and each group is packed by :func:`best_fit`.  By default the
    document-count and attention-cost capacities are as large as the token capacity allows.
    """
    scratch = Scratch(spark, "packing")
    stored = scratch.keep(pieces)
    groups = max(1, round(stored.count() / GROUP_PIECES))
    documents, cost = documents or tokens, cost or tokens ** 2

    def pack(group: pa.Table) -> pa.Table:
        bins, offsets = best_fit(group.column("length").to_numpy(), tokens, documents, cost, rule)
        bins += group.column("_group")[0].as_py() << 32
        return (group.drop_columns("_group").append_column("sequence_id", pa.array(bins))
                .append_column("offset", pa.array(offsets)))

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema.fields)
    return (stored.withColumn("_group", F.monotonically_increasing_id() % groups).groupBy("_group")
            .applyInArrow(pack, f"{names}, sequence_id long, offset long"))


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and pack documents; the tokenizer folder defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_pieces(spark, token_pieces(docs, os.path.join(folder, TOKENIZER_FILE)))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence and offset of every piece of the ``documents`` table."""
    return pack_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"))
