"""Benchmark passages in documents: found by a broadcast set of word windows, removed as spans or with the document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from bazaar.llm.licenses import words_of
from bazaar.llm.scratch import Scratch

#: Consecutive words of a benchmark item that mark a document; a shorter item counts as a whole.
WIDTH = 10
#: Distinct benchmark windows that are broadcast at once; more are searched for in several passes.
BROADCAST_WINDOWS = 500_000

#: A word in a text as written, with the other characters up to the next one.
_OTHER = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WRITTEN_WORD = f"(^[{_OTHER}]+)?[^{_OTHER}]+[{_OTHER}]*"


def benchmark_windows(benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """Distinct word windows of all items, each with the sorted ids (as text) of the items that hold it.

    An item without words has none; an item with a null id has windows but isn't listed.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of("text").alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    windows = items.where(F.size("words") > 0).select("item", "words", F.explode(starts).alias("start"))
    return windows.groupBy(F.slice("words", F.col("start"), width).alias("window")).agg(
        F.sort_array(F.collect_set("item")).alias("items"))


def benchmark_spans(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """Stretches of words that lie in benchmark windows, for every row of ``docs``.

    The hash of each word window of a text is looked up in the broadcast set, and a hit is verified
    word by word.  Overlapping and adjacent hits are one span.  Returns ``row_id``, ``doc_id``,
    ``n_words``, and per span ``start`` and ``end`` (word numbers, the end excluded) and ``items``
    (lists of item ids).  Every text also has an empty span at its end, which may be part of the last one.
    """
    # An empty window, which only the place after a text's last word yields, carries the word count.
    nothing = spark.range(1).select(
        F.array().cast("array<string>").alias("window"), F.array().cast("array<string>").alias("items"))
    windows = Scratch(spark, "benchmark").keep(
        benchmark_windows(benchmark, width).unionByName(nothing).withColumn("hash", F.xxhash64("window")))
    count, sizes = windows.agg(F.count("*"), F.collect_set(F.size("window"))).first()
    lengths = sorted(size for size in sizes if size) or [width]
    passes = -(-count // BROADCAST_WINDOWS)

    at, length, n_words = F.col("at"), F.col("length"), F.size("words")
    inside = (at + length <= n_words) | ((at == n_words) & (length == lengths[-1]))
    places = docs.select("doc_id", F.monotonically_increasing_id().alias("row_id"), words_of("text").alias("words")).select(
        "*", F.explode(F.sequence(F.lit(0), n_words)).alias("at")).select(
        "*", F.explode(F.array(*map(F.lit, lengths))).alias("length")).where(inside).withColumn(
        "hash", F.xxhash64(F.slice("words", at + 1, length)))
    hits = None
    for number in range(passes):
        part = windows.where(F.pmod("hash", F.lit(passes)) == number)
        found = places.join(F.broadcast(part), "hash").where(F.slice("words", at + 1, length) == F.col("window")).select(
            "row_id", "doc_id", "at", (at + F.size("window")).alias("end"), "items",
            F.when(F.size("window") == 0, at).alias("n_words"))
        hits = found if hits is None else hits.unionByName(found)

    before = Window.partitionBy("row_id").orderBy("at")
    apart = at > F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    spans = hits.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0))).withColumn("span", F.sum("apart").over(before))
    return spans.groupBy("row_id", "doc_id", "span").agg(
        F.max("n_words").alias("n_words"), F.min("at").alias("start"), F.max("end").alias("end"),
        F.collect_set("items").alias("items")).drop("span")


def contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per row of ``docs``, how many of its words lie in benchmark windows, and of which items.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items`` (sorted ids as text) and
    ``contaminated``.  A null text has no words.  Repeated rows are reported once each.
    """
    spans = benchmark_spans(spark, docs, benchmark, width)
    totals = spans.groupBy("row_id", "doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.flatten(F.collect_list("items"))))).alias("items"))
    return totals.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items",
                         (F.col("n_hit") > 0).alias("contaminated"))


def remove_contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, width: int = WIDTH,
                         whole_documents: bool = False) -> DataFrame:
    """Cut benchmark passages out of ``text``, or drop the documents that hold any.

    All rows and columns of ``docs`` else stay as they are, a null text too.  The white space and
    punctuation after a removed word goes with it.
    """
    # Equal texts have equal spans, so rows need no key of their own.
    digest = F.md5(F.coalesce("text", F.lit("")))
    texts = docs.select(digest.alias("doc_id"), "text").dropDuplicates(["doc_id"])
    spans = benchmark_spans(spark, texts, benchmark, width).where(F.col("end") > F.col("start")).groupBy(
        F.col("doc_id").alias("_digest")).agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    keyed = docs.withColumn("_digest", digest)
    if whole_documents:
        return keyed.join(spans, "_digest", "left_anti").select(*docs.columns)
    left = F.filter(F.regexp_extract_all("text", F.lit(_WRITTEN_WORD), F.lit(0)), lambda _, i: ~F.exists(
        "_spans", lambda span: (span["start"] <= i) & (i < span["end"])))
    cut = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.array_join(left, ""))
    return keyed.join(spans, "_digest", "left").withColumn("text", cut).select(*docs.columns)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every row of ``documents``, with the item ids as a digest."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    found = contamination(spark, docs, benchmark)
    return found.withColumn("items_sha256", F.sha2(F.array_join("items", ","), 256)).drop("items")
