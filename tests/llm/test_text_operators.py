"""Operators on document texts against brute force over small made-up rows, odd ones included."""

from __future__ import annotations

import base64
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm import compression, language, licenses, mixing, near_duplicates, packing, placement, quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string"


def made_up_documents(seed=1, count=60):
    """Random words with exact and near copies, repeats, nulls and empty texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Ärger", "naïve"]
    rows = []
    for i in range(count):
        text = " ".join(rng.choice(words) for _ in range(rng.choice([1, 2, 3, 4, 60, 200])))
        if rows and i % 3 == 0:
            parts = (rng.choice(rows)[1] or "").split(" ")
            parts[rng.randrange(len(parts))] = rng.choice(words)
            text = " ".join(parts)
        rows.append((i, text, rng.choice(["xx", None]), rng.choice(["a", "b", None]), len(text), "clash", "clash"))
    odd = [None, "", " \n\t ", "!!!", "long " * 5000, rows[0][1], rows[0][1].upper()]
    rows += [(count + i, text, None, None, None, None, None) for i, text in enumerate(odd)]
    return rows + [rows[1], rows[1], (None, rows[4][1], None, "a", None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ascii_words(text):
    return (text or "").encode().lower().split()


def test_near_duplicates_equal_brute_force(spark, docs, rows, empty):
    sets = []
    for row in rows:
        words = ascii_words(row[1])
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    names = {}
    for row, g in zip(rows, group):
        if row[0] is not None:
            names[g] = min(names.get(g, row[0]), row[0])
    want = sorted(((r[0], len(s), names.get(g)) for r, s, g in zip(rows, sets, group)), key=str)
    got = near_duplicates.near_duplicates(spark, docs, width=4).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, got.collect()), key=str) == want
    kept = near_duplicates.drop_near_duplicates(spark, docs, width=4)
    assert kept.columns == docs.columns
    worded = {g for g, s in zip(group, sets) if s}
    assert sum(bool(ascii_words(r["text"])) for r in kept.collect()) == len(worded)
    assert near_duplicates.near_duplicates(spark, empty).count() == 0


def test_large_group_of_near_copies_is_joined_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 16)
    base = [f"t{i}" for i in range(80)]
    texts = [" ".join(base[:i % 70 + 5] + [f"edit{i}"] + base[i % 70 + 5:]) for i in range(90)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = near_duplicates.near_duplicates(spark, frame, width=4)
    assert groups.select("component_id").distinct().count() == 1


def test_quality_counts_and_verdicts(docs, rows, empty):
    got = quality.quality_rules(docs).collect()
    for row in got:
        words = next((r[1] or "") for r in rows if r[0] == row["doc_id"] and (r[0] is not None or r[1])).encode().split()
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i in range(len(words) - 2) for j in range(3) if windows[tuple(words[i:i + 3])] > 1}
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(repeated))
        assert row["word_chars"] == sum(len(w.decode()) for w in words)
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert quality.quality_rules(empty).count() == 0


def test_quality_removes_failed_lines_and_keeps_clean_text():
    prose = b"A plain sentence with some words, and an end.\nAnother one follows it here.\n"
    assert quality.clean_lines(prose) == (prose, 0, 0)
    for line in (b"Home | News | Sport | Weather", b"buy&&& now*** cheap$$$", b"All rights reserved.",
                 b"Another one follows it here.", b"WIN!! BIG!! PRIZES!! NOW!!", b"go go go go go go go go go"):
        cleaned, lost, _ = quality.clean_lines(prose + line)
        assert cleaned == prose.rstrip(b"\n") and lost == len(line.split())


def test_quality_removes_menus_but_keeps_headings():
    prose = b"Our town\n\nThe market opens at eight, and closes at noon.\n"
    menu = b"Home\nAbout us\n\nContact\nPrivacy\n"
    assert quality.clean_lines(menu + b"\n" + prose) == (b"\n\n" + prose, 5, 0)
    assert quality.clean_lines(prose + menu) == (prose + b"\n", 5, 0)
    for kept in (prose, b"Home\nAbout us\nContact\n\n" + prose, b"one,\ntwo,\nthree,\nfour.\n", "一。\n二。\n三。\n四。".encode()):
        assert quality.clean_lines(kept) == (kept, 0, 0)


def test_quality_columns_equal_plain_counts(spark):
    prose = "Every word here is new and stands in a line that ends well, number {}."
    texts = ["\n".join(prose.format(i) for i in range(n)) for n in (1, 12)]
    texts += [texts[1] + "\n" + "\n".join(["a # b $ c * d"] * 3), texts[1] + "\nHome | News | Sport" * 40, "", None]
    rows = quality.quality_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        lines = [line for line in text.split("\n") if line.split()]
        assert row["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["lost_words"] == row["n_words"] - len(row["cleaned"].split())
        assert row["kept"] == (not row["base_failed"] and row["lost_words"] <= quality.MAX_LOST * row["n_words"])


def test_mix_hits_targets_and_agrees_between_runs(spark, docs, rows, empty):
    first = mixing.mix_sources(spark, docs).collect()
    assert len(first) == len(rows)
    assert sorted(map(str, first)) == sorted(map(str, mixing.mix_sources(spark, docs.repartition(5)).collect()))
    targets = {r["source_size"]: r["target"] for r in first}
    whole = sum(r["size"] for r in first)
    assert sum(targets.values()) == pytest.approx(1.5 * whole)
    assert all(r["copies"] <= 2 for r in first) and all(t <= 2 * s for s, t in targets.items())
    assert mixing.mix_sources(spark, empty).count() == 0


def test_packing_fills_sequences_with_every_token(spark, docs, rows, empty):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_pieces(spark, packing.token_pieces(docs, path, with_ids=True)).collect()
    texts = Counter()
    for ids in ([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, packing.END_ID] for r in rows):
        texts[tuple(ids[-1024:])] += 1
    last = {}
    for p in pieces:
        last[p["doc_id"]] = max(last.get(p["doc_id"], 0), p["piece"])
    assert Counter(tuple(p["ids"]) for p in pieces if p["piece"] == last[p["doc_id"]]) == texts
    sequences = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(sequences.values()) <= 1024
    assert len(sequences) <= sum(sequences.values()) / 1024 + 2
    assert packing.pack_documents(spark, empty).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_all_three_capacities(rule):
    lengths = np.random.default_rng(3).integers(1, 60, 500)
    bins, _ = packing.best_fit(lengths, 100, 4, 4000, rule)
    for chosen in range(bins.max() + 1):
        packed = lengths[bins == chosen]
        assert packed.sum() <= 100 and len(packed) <= 4 and (packed ** 2).sum() <= 4000


def test_shards_are_even_and_move_little(spark, docs, rows, empty):
    names = [f"s{i}" for i in range(10)]
    full, fewer = placement.fill_slots(names, 2003), placement.fill_slots(names[:-1], 2003)
    assert max(Counter(full).values()) - min(Counter(full).values()) <= 1
    assert sum(a != b for a, b in zip(full, fewer) if a != 9) < 0.15 * 2003
    placed = placement.place_rows(spark, docs, "doc_id", names, ["text"]).collect()
    assert len(placed) == len(rows) and len({(r["doc_id"], r["shard"]) for r in placed}) == len({r[0] for r in rows})
    assert placement.place_rows(spark, empty, "doc_id", names).count() == 0


def test_licenses_equal_a_plain_search(spark, empty):
    # Made-up texts around public license phrases.
    texts = ["Released under the MIT License, under the mit license.", "cc-by-nc and CC BY NC 4", None, "", "mit license",
             "Apache License, Version 2.0", "under the mit license", "one two",
             "Permission is hereby granted, free of charge, to any person obtaining one copy of this software and "
             "associated documentation files, to deal in the Software without restriction"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in licenses.license_labels(spark, frame).collect()}
    for i, text in enumerate(texts):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
        places = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.encode().split()]
        assert (got[i]["n_words"], got[i]["n_base"]) == (len(words), len(places))
        assert got[i]["first_word"] == (min(places)[0] if places else None)
        assert got[i]["base_labels"] == ",".join(sorted({label for _, label in places}))
    assert got[8]["labels"] == "mit" and got[8]["base_labels"] == "" and 0.6 <= got[8]["score"] < 1
    assert licenses.license_labels(spark, empty).count() == 0


def test_one_line_grants_are_labelled(spark):
    # Made-up lines that grant or only mention a license.
    lines = {"This work is licensed under the GNU General Public License, version 3.": "gpl",
             "Released under the terms of the GNU General Public License.": "gpl",
             "Licensed under the GNU Lesser General Public License.": "lgpl",
             "Licensed under the Mozilla Public License 2.0.": "mpl-2",
             "We compared the GNU General Public License with others.": ""}
    frame = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in licenses.license_labels(spark, frame).collect()}
    assert [got[i]["labels"] for i in range(len(lines))] == list(lines.values())
    assert all(got[i]["base_labels"] == "" and got[i]["n_base"] == 0 for i in got)


def test_sibling_licenses_are_told_apart(spark):
    # Made-up documents of public license notices.
    work = "This work is licensed under a Creative Commons"
    library = ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
               "General Public License as published by the Free Software Foundation")
    texts = {f"{work} Attribution 4.0 International License.": "cc-by",
             f"{work} Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
             f"{work} Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
             f"{work} Attribution-NonCommercial-ShareAlike 3.0 Unported License.": "cc-by-nc-sa",
             f"{work} (CC) Attribution-No Derivative Works 3.0 License.": "cc-by-nd",
             f"{work} license.": "",
             f"{work} Attribution 4.0 International License. {work} Attribution-ShareAlike 4.0 International License.":
                 "cc-by,cc-by-sa",
             "Distributed under the terms of the Creative Commons Attribution License.": "cc-by",
             "Licensed under CC BY-SA 4.0.": "cc-by-sa",
             library: "lgpl", library.replace("Lesser ", ""): "gpl", library.replace("GNU Lesser ", ""): "gpl"}
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.license_labels(spark, frame).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_identifier_lines_and_repeated_words_of_a_notice(spark):
    # Made-up lines; the first says a few words of a notice again and again.
    lines = {"subject to the terms of the terms of the terms of the terms of the terms of the terms of the terms": "",
             "SPDX-License-Identifier: MIT": "mit", "// SPDX-License-Identifier: Apache-2.0": "apache-2", "Licensed under MIT.": "mit",
             "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted, provided that the above copyright notice appears in all copies.": "isc",
             "This is free and unencumbered software released into the public domain.": "unlicense",
             "The author has waived all copyright and related or neighboring rights to this work.": "cc0"}
    frame = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.license_labels(spark, frame).collect()}
    assert [got[i] for i in range(len(lines))] == list(lines.values())


@pytest.mark.parametrize("rows_at_once", [4, 8192])
def test_scores_do_not_depend_on_the_block(spark, docs, tmp_path, monkeypatch, rows_at_once):
    docs.select("doc_id", "text").coalesce(1).write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    monkeypatch.setattr(compression, "BLOCK_ROWS", rows_at_once)
    whole = compression.score_texts(spark, stored, F.lit(True), block=F.lit("all")).collect()
    parts = compression.score_texts(spark, stored, F.lit(True)).collect()
    for a, b in zip(*(sorted(each, key=lambda r: (str(r["doc_id"]), r["n_tokens"], r["score"])) for each in (whole, parts))):
        assert (a["doc_id"], a["n_tokens"], a["n_known"]) == (b["doc_id"], b["n_tokens"], b["n_known"])
        assert a["score"] == pytest.approx(b["score"]) and a["base_score"] == pytest.approx(b["base_score"])


def test_word_scores_stay_finite_for_rare_bytes():
    path = os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY_FILE)
    segmenter = language.Segmenter(*language.read_pieces(path))
    rare, common = np.full((segmenter.size, 30), 1e-13), np.full((segmenter.size, 30), 1e-3)
    words = ["\U00010A00".encode() * 12, b"word", b"a"]
    low, high = segmenter.word_scores(words, rare), segmenter.word_scores(words, common)
    assert np.isfinite(low).all() and (low < high).all()


def test_language_of_held_out_texts(spark, docs, empty):
    rng = random.Random(5)
    # Made-up languages that favour different letters.
    letters = {"aa": "aeioubdg", "zz": "zkxvwryo"}
    rows = [(i, " ".join("".join(rng.choice(letters[lang]) for _ in range(rng.randint(2, 8))) for _ in range(12)), lang)
            for i in range(120) for lang in letters]
    frame = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 34", "zz")], "doc_id long, text string, lang string")
    found = language.identify_languages(spark, frame, F.col("doc_id") % 3 != 1, carry=("doc_id", "lang")).collect()
    tested = [r for r in found if r["doc_id"] % 3 == 1 and r["doc_id"] < 900]
    assert sum(r["lang"] == r["lang_pred"] for r in tested) >= 0.98 * len(tested)
    assert {r["lang_pred"] for r in found if r["doc_id"] >= 900} == {"und"}
    assert language.identify_languages(spark, empty, F.lit(True)).count() == 0


def test_forward_pass_sums_all_segmentations():
    pieces = [np.array([ord(c) for c in " ab"], np.uint64), np.array(sorted([0x2061, 0x6162]), np.uint64)]
    pieces[0].sort()
    segmenter = language.Segmenter(pieces)
    model = np.array([[0.3], [0.2], [0.1], [0.25], [0.15]])
    # " ab": space+a+b, space+ab, (space a)+b.
    want = 0.3 * 0.2 * 0.1 + 0.3 * 0.15 + 0.25 * 0.1
    assert segmenter.word_scores([b"ab"], model)[0, 0] == pytest.approx(math.log(want))


def test_pieces_of_any_length_take_part(tmp_path):
    pieces = [b" ", *(bytes([c]) for c in b"abcdefghijkl"), b"abcdefgh", b" abcdefgh", b"abcdefghijk", b"bcdefghijkl"]
    path = tmp_path / "pieces"
    path.write_text("".join(f"{base64.b64encode(p).decode()} {i}\n" for i, p in enumerate(pieces)))
    segmenter = language.Segmenter(*language.read_pieces(path))
    assert segmenter.size == len(pieces)
    words = [b"abcdefghijkl", b"abcdefgh", b"abcdefghij", b"a"]
    got = np.exp(segmenter.word_scores(words, np.full((len(pieces), 1), 0.5)))[:, 0]

    def chance(text):
        return sum(0.5 * chance(text[len(p):]) for p in pieces if text.startswith(p)) if text else 1

    assert got == pytest.approx([chance(b" " + word) for word in words])


def test_text_scores_equal_a_plain_model(spark, docs, rows, empty):
    trained = F.coalesce(F.col("doc_id") % 4 != 0, F.lit(False))
    got = compression.score_texts(spark, docs, trained, block=F.coalesce(F.col("source"), F.lit("none"))).collect()
    training = [r for r in rows if r[0] is not None and r[0] % 4]
    counts = Counter(w for r in training for w in [*ascii_words(r[1]), "end"])
    total, kinds = sum(counts.values()), len(counts)
    want = Counter()
    for r in rows:
        tokens = [*ascii_words(r[1]), "end"]
        base = sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens)
        want[r[0], len(tokens), sum(counts[t] > 0 for t in tokens), total, round(base, 3)] += 1
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 3))
                   for r in got) == want
    assert all(r["score"] < 0 for r in got)
    assert compression.score_texts(spark, empty, F.lit(True), block=F.lit("x")).count() == 0


def test_path_chances_of_a_context_sum_to_one(spark):
    from bazaar.llm.scratch import Scratch
    _, seen = compression.trie_paths([b"abracadabra", b"abba"])
    context = int(seen[3]) >> compression.SYMBOL_BITS << compression.SYMBOL_BITS
    counts = Counter(seen.tolist()) + Counter()
    rows = [(context + s, counts.get(context + s, 0)) for s in range(compression.SYMBOLS)]
    rows += [(k, n) for k, n in counts.items() if k - context not in range(compression.SYMBOLS)]
    scored = compression.path_scores(spark.createDataFrame(rows, "key long, count long"), Scratch(spark, "test"))
    own = [r["value"] for r in scored.collect() if 0 <= r["key"] - context < compression.SYMBOLS]
    assert sum(10 ** v for v in own) == pytest.approx(1, abs=1e-6)
