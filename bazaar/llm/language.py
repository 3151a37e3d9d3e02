"""Language identification by piece unigrams summed over all segmentations of each word."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from bazaar.llm.scratch import Scratch
from bazaar.llm.texts import encoded, split_words, sums_between, text_blocks

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
UNKNOWN = "und"

#: Labelled documents per language, on average, that the piece probabilities are fitted on.
TRAINING_DOCS = 1000
#: Rounds of expectation maximisation.
ROUNDS = 3
#: Pieces up to this size are 64-bit keys themselves; longer ones are followed byte by byte from there.
PIECE_BYTES = 8
#: Longer words are scored in parts of this size.
WORD_BYTES = 48
#: Words scored at once, and a factor per byte that keeps products in floating-point range.
WORDS_AT_ONCE = 1 << 15
BYTE_SCALE = 64.0


def read_pieces(path: str) -> tuple[list[np.ndarray], list[tuple[np.ndarray, np.ndarray]]]:
    """Sorted 64-bit keys of the vocabulary's short pieces, by length from 1, and its longer pieces."""
    with open(path, "rb") as lines:
        pieces = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    short = [np.unique(np.array([int.from_bytes(p, "big") for p in pieces if len(p) == size], np.uint64))
             for size in range(1, PIECE_BYTES + 1)]
    return short, longer_pieces({p for p in pieces if len(p) > PIECE_BYTES})


def longer_pieces(pieces: set[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted keys of all beginning parts of pieces over 8 bytes, by length from 8, and the piece each part is, or -1.

    The key of a part is its bytes at length 8, then the place of the part one shorter and the last byte.
    """
    numbers = {piece: number for number, piece in enumerate(sorted(pieces))}
    levels, places = [], {}
    for size in range(PIECE_BYTES, max(map(len, pieces), default=0) + 1):
        parts = sorted({p[:size] for p in pieces if len(p) >= size})
        keys = [places[p[:-1]] << 8 | p[-1] if places else int.from_bytes(p, "big") for p in parts]
        levels.append((np.array(keys, np.uint64), np.array([numbers.get(p, -1) for p in parts])))
        places = {p: place for place, p in enumerate(parts)}
    return levels


class Segmenter:
    """Sums over all ways to cut words into pieces of a fixed vocabulary."""

    def __init__(self, pieces: list[np.ndarray], longer: list[tuple[np.ndarray, np.ndarray]] = ()):
        self.pieces = pieces
        self.longer = longer
        self.first = np.cumsum([0, *map(len, pieces)])
        self.size = int(self.first[-1]) + sum(int((numbers >= 0).sum()) for _, numbers in longer)

    def _cuts(self, words: list[bytes]) -> tuple[list[tuple[int, int, np.ndarray, np.ndarray]], np.ndarray]:
        """All (start, end, rows, pieces) of words that follow a space, and the word lengths."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        longest = int(lengths.max())
        text = np.frombuffer(b"".join(b" " + w.ljust(longest - 1, b"\0") for w in words), np.uint8)
        text = text.reshape(len(words), longest).astype(np.uint64)
        cuts = []
        for start in range(longest):
            key = np.zeros(len(words), np.uint64)
            for size in range(1, min(len(self.pieces), longest - start) + 1):
                key = (key << np.uint64(8)) | text[:, start + size - 1]
                known = self.pieces[size - 1]
                if not len(known):
                    continue
                at = np.minimum(np.searchsorted(known, key), len(known) - 1)
                rows = np.flatnonzero((known[at] == key) & (lengths >= start + size))
                if len(rows):
                    cuts.append((start, start + size, rows, self.first[size - 1] + at[rows]))
            cuts.extend(self._longer_cuts(start, key, text, lengths))
        return cuts, lengths

    def _longer_cuts(self, start: int, key: np.ndarray, text: np.ndarray, lengths: np.ndarray):
        """Cuts by longer pieces from ``start`` on, where ``key`` holds the first 8 bytes."""
        rows = np.flatnonzero(lengths > start + PIECE_BYTES)
        key = key[rows]
        for size, (known, numbers) in enumerate(self.longer, PIECE_BYTES):
            if not len(rows):
                return
            at = np.minimum(np.searchsorted(known, key), len(known) - 1)
            same = known[at] == key
            rows, at = rows[same], at[same]
            ends = numbers[at] >= 0
            if ends.any():
                yield start, start + size, rows[ends], self.first[-1] + numbers[at[ends]]
            more = lengths[rows] > start + size
            rows, at = rows[more], at[more]
            if len(rows):
                key = (at.astype(np.uint64) << np.uint64(8)) | text[rows, start + size]

    def word_scores(self, words: list[bytes], model: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability in each language; ``model`` is pieces by languages."""
        scores = np.zeros((len(words), model.shape[1]))
        order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
        # Many languages need as much memory as few, with fewer words at once.
        at_once = max(1, WORDS_AT_ONCE // max(1, model.shape[1] // 8))
        for i in range(0, len(words), at_once):
            chosen = order[i:i + at_once]
            cuts, lengths = self._cuts([words[j] for j in chosen])
            scale = np.zeros((len(chosen), model.shape[1]))
            forward = self._forward(cuts, lengths, model, scale)
            scores[chosen] = np.log(forward[lengths, np.arange(len(chosen))]) + scale - lengths[:, None] * np.log(BYTE_SCALE)
        return scores

    def _forward(self, cuts, lengths: np.ndarray, model: np.ndarray, scale: np.ndarray | None = None) -> np.ndarray:
        """Summed probability of every beginning of the words.

        With ``scale``, sums are brought back to about 1 every few bytes, so that no word's
        probability vanishes, and ``scale`` takes the log of what each word's end was divided by.
        """
        forward = np.zeros((int(lengths.max()) + 1, len(lengths), model.shape[1]))
        forward[0] = 1
        scaled = 0
        for start, end, rows, pieces in cuts:
            if scale is not None and start >= scaled + PIECE_BYTES:
                scaled = start
                top = forward[start:].max(0)
                top[(lengths < start)[:, None] | (top == 0)] = 1
                forward[start:] /= top
                scale += np.log(top)
            forward[end, rows] += forward[start, rows] * model[pieces] * BYTE_SCALE ** (end - start)
        return forward

    def expected_pieces(self, words: list[bytes], counts: np.ndarray, model: np.ndarray) -> np.ndarray:
        """Expected uses of every piece in words counted ``counts`` times, for one language."""
        expected = np.zeros(self.size)
        order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
        for i in range(0, len(words), WORDS_AT_ONCE):
            chosen = order[i:i + WORDS_AT_ONCE]
            cuts, lengths = self._cuts([words[j] for j in chosen])
            forward = self._forward(cuts, lengths, model[:, None])[:, :, 0]
            backward = np.zeros_like(forward)
            backward[lengths, np.arange(len(chosen))] = counts[chosen] / forward[lengths, np.arange(len(chosen))]
            for start, end, rows, pieces in reversed(cuts):
                share = model[pieces] * BYTE_SCALE ** (end - start) * backward[end, rows]
                backward[start, rows] += share
                np.add.at(expected, pieces, share * forward[start, rows])
        return expected


def _words(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Distinct words of the texts, with overlong ones cut into parts."""
    bounds, ids, words = split_words(encoded(block.column("text")))
    parts = [[w] if len(w) <= WORD_BYTES else [w[i:i + WORD_BYTES] for i in range(0, len(w), WORD_BYTES)]
             for w in words]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    if (sizes > 1).any():
        firsts = np.cumsum(sizes) - sizes
        repeats = sizes[ids]
        ends = np.cumsum(repeats)
        within = np.arange(ends[-1]) - np.repeat(ends - repeats, repeats)
        bounds = np.concatenate([[0], ends])[bounds]
        ids = np.repeat(firsts[ids], repeats) + within
        words = [part for split in parts for part in split]
    return bounds, ids, words


def fit_pieces(spark: SparkSession, labelled: DataFrame, segmenter: Segmenter,
               per_language: int = TRAINING_DOCS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Fit piece probabilities per language on a sample of about ``per_language`` documents each.

    A document is sampled by the hash of its id and text.  Expected piece counts are summed over
    tasks, so only languages times vocabulary reaches the caller.  Returns the languages, the log
    share of each among all labelled rows, and pieces by languages.
    """
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(totals)
    if not languages:
        return [], np.empty(0), np.empty((segmenter.size, 0))
    share = F.create_map(*(F.lit(x) for name in languages for x in (name, per_language / totals[name])))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)
    sample = Scratch(spark, "language").keep(labelled.where(draw < share[F.col("lang")]).select("lang", "text"))
    model = np.full((segmenter.size, len(languages)), 1 / segmenter.size)
    for _ in range(ROUNDS):
        shared = spark.sparkContext.broadcast(model)

        def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches):
                bounds, ids, words = _words(block)
                spoken = block.column("lang").to_pylist()
                for number, language in enumerate(languages):
                    here = np.repeat([s == language for s in spoken], np.diff(bounds))
                    counts = np.bincount(ids[here], minlength=len(words))
                    used = np.flatnonzero(counts)
                    if len(used):
                        sums = segmenter.expected_pieces([words[i] for i in used], counts[used], shared.value[:, number])
                        found = np.flatnonzero(sums > 1e-9)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(found), number)), pa.array(found), pa.array(sums[found])],
                            ["language", "piece", "uses"])

        uses = sample.mapInArrow(expected, "language long, piece long, uses double").groupBy(
            "language", "piece").agg(F.sum("uses").alias("uses")).toPandas()
        model = np.full((segmenter.size, len(languages)), 0.01)
        model[uses["piece"], uses["language"]] += uses["uses"]
        model /= model.sum(0)
    counts = np.array([totals[name] for name in languages], float)
    return languages, np.log(counts / counts.sum()), model


def identify_languages(spark: SparkSession, docs: DataFrame, training: Column,
                       vocabulary_dir: str | None = None, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Predict the language of every whole text.

    Each language has a probability for every piece of a fixed public vocabulary (its folder
    defaults to ``$TOKENIZER_DIR``), fitted on rows where ``training`` holds and ``lang`` isn't
    null.  A word's probability is summed over all its segmentations by a forward pass, a text's is
    the product over its words and the language's share.  Only the text enters a prediction.

    Adds ``lang_pred`` and ``score`` (its posterior probability) to the ``carry`` columns.  A null
    text, or one without a letter, is ``und`` with score 0, and so is all if nothing is labelled.
    """
    segmenter = Segmenter(*read_pieces(os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))
    languages, prior, model = fit_pieces(
        spark, docs.where(training & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")), segmenter)
    shared = spark.sparkContext.broadcast((segmenter.pieces, segmenter.longer, languages, prior, model))
    columns = list(carry)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, longer, languages, prior, model = shared.value
        segmenter = Segmenter(pieces, longer)
        for block in text_blocks(batches):
            names, scores = [UNKNOWN] * block.num_rows, np.zeros(block.num_rows)
            if languages:
                bounds, ids, words = _words(block)
                totals = np.broadcast_to(prior, (block.num_rows, len(languages)))
                if words:
                    totals = totals + sums_between(segmenter.word_scores(words, model)[ids], bounds)
                best = totals.argmax(1)
                letters = block.column("_letters").to_numpy(zero_copy_only=False)
                names = [languages[b] if has else UNKNOWN for b, has in zip(best, letters)]
                posterior = 1 / np.exp(totals - totals.max(1, keepdims=True)).sum(1)
                scores = np.where(letters, posterior, 0.0)
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in columns), pa.array(names), pa.array(scores)],
                [*columns, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema.fields)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters")
    wanted = docs.select(*columns, *(["text"] if "text" not in columns else []), letters)
    return wanted.mapInArrow(predict, f"{fields}, lang_pred string, score double")


def held_out() -> Column:
    """Rows set aside for testing: every third document by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from rows not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held_out", held_out())
    return identify_languages(spark, docs, ~F.col("held_out"), carry=("doc_id", "held_out"))
