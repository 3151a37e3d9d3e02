"""Alignment of two tokenizers' tokens over the same texts, by lockstep merging of their byte offsets."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from bazaar.llm.scratch import Scratch
from bazaar.llm.stretches import ByteTokenizer, cut_stretches, encode_stretches, join_slices, joined
from bazaar.llm.texts import sums_between, text_blocks

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: A link is one 64-bit number: the id of the first tokenizer above so many bits, that of the second below.
ID_BITS = 32
#: Text aligned at once inside a task; all its tokens and links are in memory together.
BLOCK_BYTES = 2 << 20


class PieceTokenizer:
    """Pieces of stretches that start with a space, which the tokenizer adds itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
        self.space = [self.tokenizer.piece_to_id("▁")]
        self.content = pa.array([
            bytes([int(piece[3:5], 16)]) if self.tokenizer.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.tokenizer.id_to_piece, range(self.tokenizer.get_piece_size())))])

    def encode(self, stretches: list[str]) -> list[list[int]]:
        coded = self.tokenizer.encode([stretch[1:] for stretch in stretches], num_threads=1)
        return [self.space if stretch == " " else ids for stretch, ids in zip(stretches, coded)]


def merge_in_lockstep(a_ends: np.ndarray, a_bounds: np.ndarray, b_ends: np.ndarray,
                      b_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping token pairs of many texts, of which each has tokens ``a`` and ``b`` over the same bytes.

    ``ends`` are the byte offsets where tokens end, growing over all texts.  One step links the
    current two tokens of every text and advances the one that ends first, or both where they end
    together, which is a cut.  Finished texts are dropped from the state.  Returns per link, in
    order: the text, both token numbers, and whether a cut follows.
    """
    text = np.flatnonzero(np.diff(a_bounds) > 0)
    a, b = a_bounds[text], b_bounds[text]
    steps = []
    while len(text):
        a_end, b_end = a_ends[a], b_ends[b]
        steps.append((text, a, b, a_end == b_end))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < a_bounds[text + 1]
        if not going.all():
            text, a, b = text[going], a[going], b[going]
    if not steps:
        return text, a, b, text > 0
    links = [np.concatenate(column) for column in zip(*steps)]
    order = np.argsort(links[0], kind="stable")
    return tuple(column[order] for column in links)


class AlignedStretches:
    """Both tokenizers' tokens of distinct stretches of text, with their links and cuts."""

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer, stretches: pa.Array):
        coded = [encode_stretches(stretches, side.encode, side.content) for side in (a, b)]
        back = [join_slices(side.content.take(pa.array(ids)), bounds) for side, (ids, bounds) in zip((a, b), coded)]
        self.same = pc.and_(*(pc.equal(each, stretches.cast(pa.binary())) for each in back)).to_numpy(zero_copy_only=False)
        ends = []
        for number, side in enumerate((a, b)):
            ids, bounds = coded[number]
            sizes = np.diff(bounds)
            ids = ids[np.repeat(self.same, sizes)]
            coded[number] = ids, np.concatenate([[0], np.cumsum(sizes * self.same)])
            ends.append(np.cumsum(pc.binary_length(side.content).to_numpy()[ids], dtype=np.int64))
        (self.a, self.a_bounds), (self.b, self.b_bounds) = coded
        owner, self.a_at, self.b_at, self.cut = merge_in_lockstep(ends[0], self.a_bounds, ends[1], self.b_bounds)
        self.links = self.a[self.a_at] << ID_BITS | self.b[self.b_at]
        self.bounds = np.searchsorted(owner, np.arange(len(stretches) + 1))

    def written(self) -> pa.Array:
        """Groups of each stretch as ``a1,a2|b1;a3|b2,b3``: the ids between two cuts."""
        stops = np.flatnonzero(self.cut)
        sides = [join_slices(pa.array(ids).cast(pa.string()), np.concatenate([[0], at[stops] + 1]), ",")
                 for ids, at in ((self.a, self.a_at), (self.b, self.b_at))]
        return join_slices(pc.binary_join_element_wise(*sides, "|"), np.searchsorted(stops, self.bounds), ";")


_ALIGNED = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
            "links array<int>, times array<int>, pairs array<long>, counts array<long>")


def align_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Tokens of two tokenizers over every text, cut into groups where both end a token.

    Returns per row of ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (overlapping
    token pairs), ``groups`` (as ``a1,a2|b1;a3|b2,b3``), and its distinct links as numbers within a
    ``block`` of rows with their ``times``.  One more row a block names the block's ``pairs`` and
    ``counts`` them; the other rows have null there.  A text that is null or empty, or that a
    tokenizer doesn't give back byte for byte, has no tokens.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        a = ByteTokenizer(os.path.join(tokenizer_dir, BYTE_FILE), special=False)
        b = PieceTokenizer(os.path.join(tokenizer_dir, PIECE_FILE))
        names = [field.split()[0] for field in _ALIGNED.split(", ")]
        types = [*[pa.int64()] * 6, pa.string(), *[pa.list_(pa.int32())] * 2, *[pa.list_(pa.int64())] * 2]
        for number, block in enumerate(text_blocks(batches, block_bytes=BLOCK_BYTES)):
            rows = block.num_rows
            name = TaskContext.get().partitionId() << 32 | number
            texts = block.column("text")
            spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise("", texts, " "))
            bounds, ids, distinct = cut_stretches(spaced)
            aligned = AlignedStretches(a, b, distinct)
            # A text with a stretch that doesn't come back whole has no tokens at all.
            whole = sums_between((~aligned.same[ids]).astype(np.int64), bounds) == 0
            used = np.repeat(whole, np.diff(bounds))
            ids, bounds = ids[used], np.concatenate([[0], np.cumsum(np.diff(bounds) * whole)])
            numbers = [sums_between(each[ids], bounds) for each in (
                np.diff(aligned.a_bounds), np.diff(aligned.b_bounds),
                sums_between(aligned.cut.astype(np.int64), aligned.bounds), np.diff(aligned.bounds))]
            groups = join_slices(aligned.written().take(pa.array(ids)), bounds, ";")

            pairs, coded = np.unique(aligned.links, return_inverse=True)
            links, ends = joined(coded, aligned.bounds, ids)
            owner = np.repeat(np.arange(rows), numbers[3])
            keys, times = np.unique(owner * max(1, len(pairs)) + links, return_counts=True)
            listed = np.searchsorted(keys, np.arange(rows + 1) * max(1, len(pairs))).astype(np.int32)
            lists = [pa.ListArray.from_arrays(listed, pa.array(values.astype(np.int32)))
                     for values in (keys % max(1, len(pairs)), times)]
            columns = [pa.array(np.full(rows, name)), block.column("doc_id"), *map(pa.array, numbers), groups,
                       *lists, pa.nulls(rows, types[-2]), pa.nulls(rows, types[-1])]
            yield pa.RecordBatch.from_arrays(columns, names)
            summary = [[name], *[[None]] * 8, [pairs], [np.bincount(links, minlength=len(pairs))]]
            yield pa.RecordBatch.from_arrays([pa.array(value, kind) for value, kind in zip(summary, types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _ALIGNED)


def score_links(spark: SparkSession, aligned: DataFrame) -> DataFrame:
    """Add to each aligned row how often its links occur in all rows.

    ``count_sum`` adds the corpus-wide counts of a row's links; ``n_best`` counts the links whose
    count is the highest of their second token.  Pair counts grow with the corpus, so they aren't
    broadcast: a block of rows gets those it needs by a join.
    """
    needed = aligned.where(F.col("pairs").isNotNull()).select(
        "block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("at", "found")).select(
        "block", "at", F.col("found.pairs").alias("pair"), F.col("found.counts").alias("count"))
    second = F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1))
    totals = needed.groupBy("pair").agg(F.sum("count").alias("count")).withColumn(
        "best", F.col("count") == F.max("count").over(Window.partitionBy(second)))
    answers = needed.drop("count").join(totals, "pair").select(
        F.col("block").alias("home"), "at", "count", "best")

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("at")
        count = known.column("count").to_numpy()
        best = known.column("best").to_numpy().astype(np.int64)
        rows = rows.combine_chunks()
        links, times = (pc.list_flatten(rows.column(name)).to_numpy() for name in ("links", "times"))
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(rows.column("links")).to_numpy(), dtype=np.int64)])
        return rows.drop_columns(["block", "links", "times"]).append_column(
            "n_best", pa.array(sums_between(best[links] * times, bounds))).append_column(
            "count_sum", pa.array(sums_between(count[links] * times, bounds)))

    rows = aligned.where(F.col("pairs").isNull()).drop("pairs", "counts")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name not in ("block", "links", "times"))
    return rows.groupBy("block").cogroup(answers.groupBy("home")).applyInArrow(score, f"{kept}, n_best long, count_sum long")


def alignment_report(spark: SparkSession, docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Token, group and link counts of every row, its links' corpus-wide counts, and a digest of its groups."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_documents(docs, tokenizer_dir).withColumn("groups_sha256", digest).drop("groups")
    return score_links(spark, Scratch(spark, "alignment").keep(aligned))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of all ``documents``; the tokenizer files are in ``$TOKENIZER_DIR``."""
    return alignment_report(spark, spark.read.parquet(f"{folder}/documents.parquet"), os.environ["TOKENIZER_DIR"])
