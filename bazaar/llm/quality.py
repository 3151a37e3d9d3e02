"""Line-first quality rules for documents."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from bazaar.llm.texts import encoded, split_words, sums_between, text_blocks

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

#: A document is rejected when its failed lines hold more than this share of its words.
MAX_LOST = 0.3
#: Fewer words than these, or more repeated ones, reject a document whatever its lines.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Lines with one of these phrases and at most 40 words are page furniture, not text.
BOILERPLATE = re.compile(
    rb"all rights reserved|terms of (?:use|service)|privacy policy|cookie (?:policy|settings)|we use cookies"
    rb"|enable javascript|lorem ipsum|click here|subscribe to our newsletter|sign (?:in|up) (?:now|to)"
    rb"|alle rechte vorbehalten|tous droits r\xc3\xa9serv\xc3\xa9s|todos los derechos reservados", re.IGNORECASE)


#: As many lines in a row, each short and none ending like a sentence or a part of one, are a menu or a list of tags.
MENU_LINES = 4
MENU_WORDS = 5
MENU_BYTES = 60
CLOSING = tuple(mark.encode() for mark in ".,;:!?…。，、；：！？．؟،؛।\"'”’»)]")


def line_fails(line: bytes, seen: set[bytes]) -> bool:
    """Whether one line with a word is repeated, navigation, boilerplate or noise.

    A line fails if it equals an earlier one of three words or more; if it is a menu (a separator
    bar for every third word, two at least); if it has a boilerplate phrase; if symbols or
    exclamation marks number half its words or more; if it says one word over and over; or if 40
    words or more go without any sentence punctuation.
    """
    words = line.split()
    count = len(words)
    if count >= 3 and line in seen:
        return True
    bars = line.count(b"|") + line.count("»".encode()) + line.count("›".encode())
    if bars and 3 * bars >= count and (bars >= 2 or count <= 3):
        return True
    symbols = len(line) - len(line.translate(None, SYMBOLS))
    if 2 * symbols >= count or (count >= 4 and 2 * line.count(b"!") >= count):
        return True
    if count >= 8 and 10 * sum(a == b for a, b in zip(words, words[1:])) >= 3 * count:
        return True
    if count <= 40:
        return bool(BOILERPLATE.search(line))
    return len(line) == len(line.translate(None, b".,;:!?")) and not re.search("[。．！？؟।…]".encode(), line)


def menu_lines(lines: list[bytes]) -> set[int]:
    """Places of the lines that stand among ``MENU_LINES`` or more short ones without end punctuation.

    Lines without a word between them don't count.  The last short line before a sentence is its
    heading, and stays, if an empty line parts it from those above.
    """
    menus, run = set(), []
    parted = False
    for place, line in enumerate([*lines, None]):
        short = line is not None and line.strip(WHITE_SPACE)
        if short == b"":
            parted = True
            continue
        if short and len(short) <= MENU_BYTES and len(short.split()) <= MENU_WORDS and not short.endswith(CLOSING):
            run.append((place, parted))
        else:
            if line is not None and run and run[-1][1]:
                run.pop()
            if len(run) >= MENU_LINES:
                menus.update(where for where, _ in run)
            run = []
        parted = False
    return menus


def clean_lines(text: bytes) -> tuple[bytes, int, int]:
    """The text without failed lines, the words it lost, and its number of repeated lines."""
    kept, seen = [], set()
    lost = repeated = 0
    lines = text.split(b"\n")
    menus = menu_lines(lines) if len(lines) >= MENU_LINES else ()
    for place, line in enumerate(lines):
        if not line.strip(WHITE_SPACE):
            kept.append(line)
            continue
        repeated += line in seen
        if place in menus or line_fails(line, seen):
            lost += len(line.split())
        else:
            kept.append(line)
        seen.add(line)
    return (text if not lost else b"\n".join(kept)), lost, repeated


def repeated_words(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the words inside three-word windows that the text has at least twice."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    covered = np.zeros(len(ids), bool)
    starts = np.flatnonzero(owner[2:] == owner[:-2]) if len(ids) > 2 else np.empty(0, np.int64)
    if len(starts):
        size = int(ids.max()) + 1
        pairs = np.unique(ids[starts] * size + ids[starts + 1], return_inverse=True)[1]
        windows = np.unique(pairs * size + ids[starts + 2], return_inverse=True)[1]
        _, which, count = np.unique(owner[starts] * (int(windows.max()) + 1) + windows,
                                    return_inverse=True, return_counts=True)
        again = starts[count[which] > 1]
        for shift in range(3):
            covered[again + shift] = True
    return sums_between(covered.astype(np.int64), bounds)


RULE_COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                "base_failed boolean, lost_words long, kept boolean, cleaned string")


def quality_rules(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",), with_text: bool = True) -> DataFrame:
    """Judge every text line by line and drop documents that lose too much of it.

    Adds to the ``carry`` columns of each row: ``n_words`` (between ASCII white space),
    ``word_chars`` (code points in them), ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under 50 words, or over half of them in repeated three-word windows),
    ``lost_words`` (in failed lines and in menus of short lines without end punctuation, which
    unpunctuated verse resembles), ``kept``, and, unless ``with_text`` is false, ``cleaned``,
    the text without failed lines.  A null or empty text has no words, so it fails.
    """
    fields = [f for f in docs.select(*carry).schema.fields]
    added = RULE_COLUMNS if with_text else RULE_COLUMNS.removesuffix(", cleaned string")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), added])
    columns = list(carry)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "_text"):
            texts = encoded(block.column("_text"))
            bounds, ids, _ = split_words(texts, lower=False)
            words = np.diff(bounds)
            repeats = repeated_words(ids, bounds)
            chars = [len(t.translate(None, WHITE_SPACE + CONTINUATION_BYTES)) for t in texts]
            symbols = [len(t) - len(t.translate(None, SYMBOLS)) for t in texts]
            cleaned, lost, lines = zip(*map(clean_lines, texts))
            failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * words)
            kept = ~failed & (np.array(lost) <= MAX_LOST * words)
            arrays = [pa.array(words), pa.array(chars, pa.int64()), pa.array(symbols, pa.int64()),
                      pa.array(lines, pa.int64()), pa.array(repeats), pa.array(failed),
                      pa.array(lost, pa.int64()), pa.array(kept)]
            if with_text:
                arrays.append(pa.array(cleaned, pa.binary()).cast(pa.string()))
            names = [n.split()[0] for n in added.split(", ")]
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in columns), *arrays], [*columns, *names])

    return docs.select(*carry, F.col("text").alias("_text")).mapInArrow(judge, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every row of ``documents``."""
    return quality_rules(spark.read.parquet(f"{folder}/documents.parquet"), with_text=False)
