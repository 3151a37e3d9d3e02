"""Language-model scores by prediction by partial matching over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from bazaar.llm.scratch import Scratch
from bazaar.llm.texts import encoded, hash_words, split_words, sums_between, text_blocks

#: Bytes of context of the longest trie path.
ORDER = 4
#: The symbol before and after a text; bytes are symbols 0 to 255.
EDGE = 256
SYMBOLS = 257
SYMBOL_BITS = 9
#: Neighbouring rows of a file that are scored together by default.
BLOCK_ROWS = 8192
#: Text handled at once when positions are expanded to 64-bit keys.
STREAM_BYTES = 1 << 19


def trie_paths(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Key of the path (context and symbol) at every position, the end of text included.

    Returns the bounds of each text's positions, and the keys, with the symbol in the lowest bits.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    gap = bytes(ORDER + 1)
    stream = np.frombuffer(gap[1:] + gap.join(texts) + gap[:1], np.uint8).astype(np.int64)
    ends = ORDER + bounds[1:] - 1 + ORDER * np.arange(len(texts))
    before = (np.append(ORDER - 1, ends[:-1] + ORDER)[:, None] - np.arange(ORDER)).ravel()
    stream[ends] = EDGE
    stream[before] = EDGE
    keys = np.zeros(len(stream) - ORDER, np.int64)
    for back in range(ORDER, -1, -1):
        keys <<= SYMBOL_BITS
        keys |= stream[ORDER - back:len(stream) - back]
    inside = np.ones(len(stream), bool)
    inside[before] = False
    return bounds, keys[inside[ORDER:]]


def word_keys(words: list[bytes]) -> np.ndarray:
    """Negative 64-bit keys of words, apart from those of trie paths."""
    return (hash_words(words) | np.uint64(1 << 63)).view(np.int64)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts), len(distinct)).astype(np.int64)


def _needed_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every distinct path and word of a block of rows, with its number of training occurrences."""
    held, keys, counts = None, [], []

    def flush():
        distinct, count = _merged(keys, counts)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(distinct), held)), pa.array(distinct), pa.array(count)], ["block", "key", "count"])

    for batch in text_blocks(batches, block_bytes=STREAM_BYTES):
        blocks = pc.unique(batch.column("block")).to_pylist()
        for block in blocks:
            part = batch if len(blocks) == 1 else batch.filter(pc.equal(batch.column("block"), block))
            if keys and block != held:
                yield flush()
                keys, counts = [], []
            held = block
            texts = [t.lower() for t in encoded(part.column("text"))]
            trained = part.column("training").to_numpy(zero_copy_only=False)
            bounds, paths = trie_paths(texts)
            learned = np.repeat(trained, np.diff(bounds))
            seen, count = np.unique(paths[learned], return_counts=True)
            unlearned = np.unique(paths[~learned])
            bounds, ids, words = split_words(texts)
            uses = np.bincount(ids, np.repeat(trained, np.diff(bounds)), len(words))
            keys += [seen, unlearned, word_keys(words)]
            counts += [count, np.zeros(len(unlearned)), uses]
            if len(keys) > 24:
                distinct, count = _merged(keys, counts)
                keys, counts = [distinct], [count]
    if keys:
        yield flush()


def path_scores(counts: DataFrame, scratch: Scratch) -> DataFrame:
    """log10 probability of every trie path ``(key, count)``, blended over all context lengths.

    A context that was seen ``total`` times with ``kinds`` different symbols gives a seen symbol
    (count - 1/2) / total, and escapes with kinds / (2 total) to the context one byte shorter.
    Symbols that it has seen are excluded there: the shorter context's probabilities are divided by
    what is left without them.  Below the empty context all symbols are equally likely.
    """
    shorter = None
    for order in range(ORDER + 1):
        mask = (1 << SYMBOL_BITS * (order + 1)) - 1
        paths = counts.groupBy(F.col("key").bitwiseAND(F.lit(mask)).alias("key")).agg(F.sum("count").alias("count"))
        if shorter is None:
            paths = paths.withColumn("lower", F.lit(1 / SYMBOLS))
        else:
            suffix = F.col("key").bitwiseAND(F.lit(mask >> SYMBOL_BITS))
            paths = paths.withColumn("suffix", suffix).join(
                shorter.select(F.col("key").alias("suffix"), F.col("chance").alias("lower")), "suffix").drop("suffix")
        context = Window.partitionBy(F.shiftright("key", SYMBOL_BITS))
        seen = F.col("count") > 0
        paths = (paths.withColumn("total", F.sum("count").over(context))
                 .withColumn("kinds", F.count_if(seen).over(context))
                 .withColumn("excluded", F.sum(F.when(seen, F.col("lower")).otherwise(0.0)).over(context)))
        left = F.greatest(1 - F.col("excluded"), F.lit(1e-9))
        chance = (F.when(F.col("total") == 0, F.col("lower")).when(seen, (F.col("count") - 0.5) / F.col("total"))
                  .otherwise(F.col("kinds") / (2 * F.col("total")) * F.col("lower") / left))
        shorter = scratch.keep(paths.select("key", chance.alias("chance")))
    return shorter.select("key", F.log10("chance").alias("value"))


def score_texts(spark: SparkSession, docs: DataFrame, training: Column, block: Column | None = None) -> DataFrame:
    """Score whole texts by a byte model, and by word counts, of the rows where ``training`` holds.

    Both models count over all training rows and grow with them, so neither is broadcast.  Rows
    are scored in blocks: a block lists the distinct paths and words it needs, gets their values by
    a join, and meets its texts again.  ``block`` names the block of a row and must not change
    between two reads; blocks of neighbouring rows need the fewest entries.  By default a block is
    a slice of a file, as the session's ``spark.sql.files.maxPartitionBytes`` cuts them.

    A-Z is lower-cased.  Tokens are the words between ASCII white space, and one end of text.
    Returns ``doc_id``, ``held_out`` (not training), ``n_tokens``, ``n_known`` (tokens that training
    texts have), ``train_tokens``, ``base_score`` (log10 probability by add-one word counts) and
    ``score`` (by the byte model).  A null text is empty: only its end is scored.
    """
    scratch = Scratch(spark, "text-scores")
    if block is None:
        block = F.concat_ws("@", "_metadata.file_path", F.floor(F.col("_metadata.row_index") / BLOCK_ROWS))
    rows = docs.select("doc_id", "text", F.xxhash64(block).alias("block"), F.coalesce(training, F.lit(False)).alias("training"))
    needed = scratch.keep(rows.select("text", "block", "training").mapInArrow(
        _needed_keys, "block long, key long, count long"))
    counts = scratch.keep(needed.groupBy("key").agg(F.sum("count").alias("count")))
    words = counts.where("key < 0")
    paths = path_scores(counts.where("key >= 0"), scratch)
    ends = rows.where("training").count()
    used = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    tokens, kinds = used[0] + ends, used[1] + (ends > 0)
    values = words.select("key", F.col("count").cast("double").alias("value")).unionByName(paths)
    answers = needed.select("block", "key").join(values, "key").select("block", "key", "value")

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        # A block that several tasks listed has a key more than once.
        keys, first = np.unique(known.column("key").to_numpy(), return_index=True)
        value = known.column("value").to_numpy()[first]
        place = pd.Index(keys).get_indexer
        results = []
        for batch in text_blocks(texts.to_batches(), block_bytes=STREAM_BYTES):
            lowered = [t.lower() for t in encoded(batch.column("text"))]
            bounds, found = trie_paths(lowered)
            total = np.add.reduceat(value[place(found)], bounds[:-1])
            bounds, ids, distinct = split_words(lowered)
            count = value[place(word_keys(distinct))][ids] if distinct else np.empty(0)
            n_tokens = np.diff(bounds) + 1
            base = sums_between(np.log10(count + 1), bounds) + np.log10(ends + 1) - n_tokens * np.log10(tokens + kinds + 1)
            results.append(pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.invert(batch.column("training")), pa.array(n_tokens),
                 pa.array(sums_between((count > 0).astype(np.int64), bounds) + int(ends > 0)),
                 pa.array(np.full(len(n_tokens), tokens)), pa.array(base), pa.array(total)],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]))
        return pa.Table.from_batches(results)

    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all ``documents``; every seventh by its id's checksum is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(spark, docs, F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 != 2, F.lit(True)))
