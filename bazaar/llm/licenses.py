"""License notices in documents, found by diagonal voting over word k-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

GRAM = 3

#: Short phrases that name a license; every place where their words stand counts.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening sentences of public license notices; a close variant is enough.  Labels in FAMILIES stand for siblings.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with "
    "the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation": "gnu",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice": "isc",
    "in no event will the authors be held liable for any damages arising from the use of this software permission is "
    "granted to anyone to use this software for any purpose": "zlib",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "has waived all copyright and related or neighboring rights": "cc0",
    "this program and the accompanying materials are made available under the terms of the eclipse public license": "epl",
    "this work is licensed under a creative commons attribution noncommercial": "cc",
    "this work is licensed under a creative commons attribution sharealike": "cc",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc",
}

#: One-line grants, of which all words must stand: a mere mention of a license, or a sibling of it, isn't a grant.
GRANTS = {f"under the {words}": label for name, label in {
    "gnu general public license": "gpl", "gnu gpl": "gpl", "gpl": "gpl", "gplv2": "gpl", "gplv3": "gpl",
    "gnu lesser general public license": "lgpl", "gnu lgpl": "lgpl", "lgpl": "lgpl",
    "gnu affero general public license": "agpl", "gnu agpl": "agpl", "agpl": "agpl",
    "mozilla public license": "mpl-2", "bsd license": "bsd",
}.items() for words in (name, f"terms of the {name}")} | {
    f"under {words}{name}": "cc" for name in ("creative commons attribution", "cc by")
    for words in ("", "a ", "the ", "the terms of the ")} | {
    # Identifier lines of source files, and the shortest grant.
    f"spdx license identifier {name}": label for name, label in {
        "mit": "mit", "apache 2 0": "apache-2", "isc": "isc", "zlib": "zlib", "unlicense": "unlicense", "cc0 1 0": "cc0",
        "epl 2 0": "epl", "mpl 2 0": "mpl-2", "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "gpl 2 0": "gpl",
        "gpl 3 0": "gpl", "lgpl 2 1": "lgpl", "lgpl 3 0": "lgpl", "agpl 3 0": "agpl"}.items()} | {
    "licensed under mit": "mit", "released under mit": "mit"}

#: Licenses whose notices differ in a few words only: what names one, and the label's parts.
FAMILIES = {
    "cc": (r"\b(attribution|(cc|commons) by)( (non ?commercial|nc|share ?alike|sa|no ?deriv[a-z]*( works?)?|nd)\b)*",
           "cc-by", {"nc|commercial": "-nc", "nd|deriv": "-nd", "sa|share": "-sa"}, ""),
    "gnu": (r"^.*?(general public|gpl|$)", "", {"(lesser|library) general|lgpl": "l", "affero general|agpl": "a"}, "gpl"),
}
#: So many words from the first hit of a notice on are searched for the name.
NAME_WORDS = 40

#: Share of a notice's k-grams that a merged diagonal must hold.
MIN_COVERAGE = 0.6
#: Diagonals up to so many words apart are one span with insertions or deletions.
MERGE_WORDS = 4

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: str):
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lowered, NOT_WORD), "")


def family_name(words):
    """Per hit, the words that name a license of the template's family, null for other templates."""
    ahead = F.array_join(F.slice(words, F.col("at") + 1, NAME_WORDS), " ")
    return F.coalesce(*(F.when(F.col("label") == family, F.regexp_extract(ahead, pattern, 0))
                        for family, (pattern, *_) in FAMILIES.items()))


def sibling_label(label, name):
    """The label itself or, for a family, that of the sibling named; null if none is."""
    for family, (_, start, parts, end) in FAMILIES.items():
        added = (F.when(name.rlike(word), part).otherwise("") for word, part in parts.items())
        sibling = F.when(name != "", F.concat(F.lit(start), *added, F.lit(end)))
        label = F.when(F.col("label") == family, sibling).otherwise(label)
    return label


def template_grams(spark: SparkSession) -> DataFrame:
    """All k-grams of all templates with their positions, and one entry that every text matches."""
    templates = [(text, label, text in PHRASES, text not in NOTICES)
                 for text, label in (PHRASES | NOTICES | GRANTS).items()]
    listed = F.array(*(F.struct(F.lit(i).alias("template"), F.lit(text).alias("text"), F.lit(label).alias("label"),
                                F.lit(phrase).alias("phrase"), F.lit(exact).alias("exact"))
                       for i, (text, label, phrase, exact) in enumerate(templates)))
    words = spark.range(1).select(F.inline(listed)).withColumn("words", F.split("text", " "))
    grams = words.withColumn("n_grams", F.size("words") - GRAM + 1).withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.col("n_grams") - 1))).select(
        "template", "label", "phrase", "exact", "n_grams", "position",
        F.slice("words", F.col("position") + 1, GRAM).alias("gram"))
    none = spark.range(1).select(
        F.lit(-1).alias("template"), F.lit(None).cast("string").alias("label"), F.lit(False).alias("phrase"),
        F.lit(False).alias("exact"),
        F.lit(0).alias("n_grams"), F.lit(0).alias("position"), F.array().cast("array<string>").alias("gram"))
    return grams.unionByName(none).withColumn("hash", F.xxhash64("gram"))


def license_spans(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Spans of every text that repeat a license phrase, grant or notice.

    The hashes of all three-word windows of a text are joined with the fixed list of template
    windows; a hit votes for the diagonal (text position minus template position) that it lies
    on.  Phrases and grants need a whole diagonal.  For notices, neighbouring diagonals are merged and must
    hold 60% of the windows, each counted once however often the text repeats it.  Hits are verified word by word.  Where sibling licenses share most of
    a notice, the label is that of the sibling named from the first hit on.

    Returns ``row_id``, ``doc_id``, ``n_words``, and per span ``label``, ``phrase``, ``start``
    and ``coverage``; a text without spans has one row with a null label.  A null text is empty.
    """
    hashes = F.transform(F.sequence(F.lit(0), F.size("words") - GRAM),
                         lambda i: F.xxhash64(F.slice("words", i + 1, GRAM)))
    listed = F.when(F.size("words") >= GRAM, hashes).otherwise(F.array().cast("array<long>"))
    marker = F.xxhash64(F.array().cast("array<string>"))
    windows = docs.select("doc_id", F.monotonically_increasing_id().alias("row_id"), words_of("text").alias("words")).select(
        "doc_id", "row_id", "words", F.posexplode(F.concat(listed, F.array(marker))).alias("at", "hash"))
    same = F.when(F.col("template") < 0, F.col("at") == F.greatest(F.size("words") - GRAM + 1, F.lit(0))).otherwise(
        F.slice("words", F.col("at") + 1, GRAM) == F.col("gram"))
    hits = windows.join(F.broadcast(template_grams(spark)), "hash").where(same).select(
        "row_id", "doc_id", "template", "label", "phrase", "exact", "n_grams",
        (F.col("at") - F.col("position")).alias("start"), "position",
        F.when(F.col("template") < 0, F.size("words")).cast("long").alias("n_words"),
        F.struct("at", family_name("words").alias("name")).alias("first")).repartition("row_id")
    keys = ["row_id", "doc_id", "template", "label", "phrase", "exact", "n_grams"]
    diagonals = hits.groupBy(*keys, "start").agg(
        F.collect_list("position").alias("votes"), F.max("n_words").alias("n_words"), F.min("first").alias("first"))
    along = Window.partitionBy("row_id", "template").orderBy("start")
    apart = F.col("exact") | (F.col("start") - F.lag("start", 1, -1 << 30).over(along) > MERGE_WORDS)
    spans = diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(along))
    merged = spans.groupBy(*keys, "span").agg(
        F.min("start").alias("start"), F.size(F.array_distinct(F.flatten(F.collect_list("votes")))).alias("votes"),
        F.max("n_words").alias("n_words"),
        F.min("first").alias("first"))
    coverage = F.when(F.col("template") >= 0, F.least(F.lit(1.0), F.col("votes") / F.col("n_grams")))
    enough = F.when(F.col("exact"), 1.0).otherwise(MIN_COVERAGE)
    label = sibling_label(F.col("label"), F.col("first.name"))
    found = merged.withColumn("coverage", coverage).withColumn("label", label)
    return found.where((F.col("template") < 0) | ((F.col("coverage") >= enough) & F.col("label").isNotNull())).select(
        "row_id", "doc_id", "n_words", "label", "phrase", "start", "coverage")


def license_labels(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: word count, places of the license phrases, and all license labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the short phrases alone;
    ``labels`` adds those of grants and notices; ``score`` is the best coverage, 0 without any.
    """
    spans = license_spans(spark, docs)
    phrase = F.col("phrase")

    def joined(label):
        return F.concat_ws(",", F.sort_array(F.collect_set(label)))

    return spans.groupBy("row_id", "doc_id").agg(
        F.max("n_words").alias("n_words"), F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        joined(F.when(phrase, F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"),
        F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score")).drop("row_id")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every row of ``documents``."""
    return license_labels(spark, spark.read.parquet(f"{folder}/documents.parquet"))
