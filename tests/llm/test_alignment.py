"""Alignment of two tokenizers against whole-text encoding and plain loops, over made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from bazaar.llm import alignment, stretches

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with odd white space, special tokens, rare characters, nulls and repeats."""
    rng = random.Random(5)
    marks = [" ", "  ", "\n", " \n", "\t", " ", "  ", "　", "\x1c", "\x85 ", ", ", "'s ", "don't", "<|endoftext|>", "</s>",
             "<s> ", "<0x41>", "▁", "\0", "é", "ß", "İ", "日本語", "🙂", "́", "12 345", "AND", "ﬁ", "the ", " of", "word"]
    made = ["".join(rng.choice(marks) for _ in range(rng.randint(1, 25))) for _ in range(250)]
    plain = ["The quick brown fox jumps over the lazy dog. " * n for n in range(1, 5)]
    odd = [None, "", " ", "a ", " a", "x" * 3000, "l'été, déjà  vu", "The quick brown fox", "The quick brown fox"]
    return [(i, text) for i, text in enumerate([*made, *plain, *odd])] + [(0, made[0]), (None, "null id")]


def bytes_of(piece):
    return bytes([int(piece[3:5], 16)]) if len(piece) == 6 and piece.startswith("<0x") else piece.replace("▁", " ").encode()


def test_report_equals_brute_force(spark, rows):
    a = Tokenizer.from_file(os.path.join(FOLDER, alignment.BYTE_FILE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, alignment.PIECE_FILE))
    aligned, counts = [], Counter()
    for _, text in rows:
        ids_a, ids_b, groups, links = [], [], [], []
        if text and b"".join(bytes_of(p) for p in b.encode(text, out_type=str)) == (" " + text).encode():
            ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            # A byte-level token has one character for each byte.
            sizes = [len(a.id_to_token(i)) for i in ids_a], [len(bytes_of(b.id_to_piece(i))) for i in ids_b]
            i = j = first_i = first_j = 0
            end_a, end_b = sizes[0][0], sizes[1][0]
            while True:
                links.append((ids_a[i], ids_b[j]))
                step_a, step_b = end_a <= end_b, end_b <= end_a
                i, j = i + step_a, j + step_b
                if step_a and step_b:
                    groups.append(",".join(map(str, ids_a[first_i:i])) + "|" + ",".join(map(str, ids_b[first_j:j])))
                    first_i, first_j = i, j
                    if i == len(ids_a):
                        break
                end_a += sizes[0][i] if step_a else 0
                end_b += sizes[1][j] if step_b else 0
        counts.update(links)
        aligned.append((ids_a, ids_b, groups, links))
    highest = Counter()
    for (_, second), count in counts.items():
        highest[second] = max(highest[second], count)
    want = [(row[0], len(ids_a), len(ids_b), len(groups), len(links), sha256(";".join(groups).encode()).hexdigest() if groups else "",
             sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links))
            for row, (ids_a, ids_b, groups, links) in zip(rows, aligned)]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, block string").repartition(3)
    got = alignment.alignment_report(spark, docs, FOLDER)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert sorted(map(tuple, got.select(columns).collect()), key=str) == sorted(want, key=str)
    assert sum(row[1] > 0 for row in want) > 50 and sum(row[1] == 0 for row in want) > 20


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.alignment_report(spark, docs, FOLDER).count() == 0


def test_no_token_has_a_space_after_other_than_white_space():
    b = alignment.PieceTokenizer(os.path.join(FOLDER, alignment.PIECE_FILE))
    a = stretches.ByteTokenizer(os.path.join(FOLDER, alignment.BYTE_FILE))
    for content in [*a.content.to_pylist(), *b.content.to_pylist()]:
        assert not re.search(r"\S ", content.decode(errors="replace"))


def test_stretches_join_to_the_texts(rows):
    import pyarrow as pa

    texts = pa.array(["cut off", *(text for _, text in rows)])[1:]
    bounds, ids, distinct = stretches.cut_stretches(texts)
    parts = distinct.to_pylist()
    assert ["".join(parts[i].decode() for i in ids[a:b]) for a, b in zip(bounds, bounds[1:])] == [t or "" for _, t in rows]
    assert len(set(parts)) == len(parts)
