"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all rows that the stage before it kept.
Between stages the rows are written as Parquet to the shared folder in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from bazaar.llm.language import UNKNOWN, identify_languages
from bazaar.llm.mixing import mix_sources, repeat_rows
from bazaar.llm.near_duplicates import drop_near_duplicates
from bazaar.llm.packing import pack_documents
from bazaar.llm.quality import quality_rules
from bazaar.llm.scratch import Scratch

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

#: A text whose likeliest language has a lower probability is of no certain language.
MIN_LANGUAGE_SCORE = 0.5


def clean_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failed lines, and documents that lose too much by it."""
    judged = quality_rules(docs, carry=("doc_id", "lang", "source"))
    return judged.where("kept").withColumn("text", F.col("cleaned")).withColumn(
        "n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents without letters or of no certain language; learn from all labelled ones."""
    named = identify_languages(spark, docs, F.lit(True), carry=tuple(COLUMNS))
    return named.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(*COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(spark, docs.select(*COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or sample the documents of each source to its target share."""
    return repeat_rows(mix_sources(spark, docs, carry=tuple(COLUMNS)), COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and place every piece in a training sequence."""
    return pack_documents(spark, docs)


STAGES = [
    ("quality rules", clean_by_rules),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_copies),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
