"""The five stages in turn over made-up documents, odd rows included."""

from __future__ import annotations

import random

import corpus_pipeline


def made_up_documents():
    """Clean texts of two invented languages, near copies, a menu, and odd rows."""
    rng = random.Random(11)
    letters = {"aa": "aeioubdg", "zz": "zkxvwryo"}

    def text(lang):
        words = ["".join(rng.choice(letters[lang]) for _ in range(rng.randint(3, 8))) for _ in range(120)]
        return ". ".join(" ".join(words[i:i + 12]) for i in range(0, 120, 12)) + "."

    rows = [(i, text(lang), lang, rng.choice(["web", "books", None])) for i, lang in enumerate(["aa", "zz"] * 30)]
    rows += [(100 + i, rows[i][1] + " end", rows[i][2], "copies") for i in range(10)]
    rows += [(200, None, "aa", "web"), (201, "", "zz", "web"), (202, " \n", None, None), (203, "Home | News | Sport\n" * 40, "aa", "web")]
    return [(*row, len(row[1] or "")) for row in rows]


def test_clean_texts_come_through_once_and_packed(spark, tmp_path):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(2).write.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name.replace(" ", "_")))
        docs = spark.read.parquet(str(tmp_path / name.replace(" ", "_")))
        kept[name] = {row["doc_id"] for row in docs.select("doc_id").collect()}
    names = list(kept)
    clean = set(range(60))
    assert kept[names[0]] == kept[names[1]] == clean | {100 + i for i in range(10)}
    assert kept[names[2]] == clean
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len({(r["doc_id"], r["row_id"], r["piece"]) for r in packed}) == len(packed)
    filled = {}
    for r in sorted(packed, key=lambda r: r["offset"]):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 1024


def test_empty_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
