"""Mixing sources to target weights by repeating and sampling documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from bazaar.functions.ranking import with_global_position
from bazaar.llm.scratch import Scratch

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: The mix holds this share of all words, and at most so many times the words of one source.
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0
#: Hash seeds tried per source; the one whose sample comes nearest the target is used.
SEEDS = 32

WORD = r"[^\x20\x09-\x0D]+"


def text_size(text: str = "text"):
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(seed):
    """A number in [0, 1) that depends on the row's id, source and size, and on the seed."""
    return F.pmod(F.xxhash64(seed, "doc_id", "source", "size"), F.lit(1 << 53)) / float(1 << 53)


def source_targets(sizes: DataFrame, scratch: Scratch) -> DataFrame:
    """Per source: ``source_size``, and ``target``, its share of the mix by weight.

    A source whose share exceeds its cap gets the cap, and the others share what is left, until no
    share exceeds its cap.  Null is a source of its own and comes last.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = [F.col("source").isNull().asc(), F.col("source").asc()]
    weights = F.array(*map(F.lit, WEIGHTS))
    sources = scratch.keep(with_global_position(totals, order, "position").select(
        "source", "source_size", (F.col("source_size") * MOST_REPEATS).alias("cap"),
        F.get(weights, ((F.col("position") - 1) % len(WEIGHTS)).cast("int")).alias("weight")))
    whole = (sources.agg(F.sum("source_size")).first()[0] or 0) * TOTAL_SHARE
    level = 0.0
    while True:
        capped = F.col("weight") * level >= F.col("cap")
        full, open_weight = sources.agg(F.sum(F.when(capped, F.col("cap"))),
                                        F.sum(F.when(~capped, F.col("weight")))).first()
        higher = (whole - (full or 0.0)) / open_weight if open_weight else level
        if higher <= level:
            break
        level = higher
    return sources.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def mix_sources(spark: SparkSession, docs: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Say how often each document enters the mix.

    A source's rate is its target over its size.  Each of its documents is taken floor(rate)
    times, and once more if a hash-seeded draw falls below the rate's fraction.  As few long
    documents can throw a source off its target, the draws of several seeds are added up per source
    and the nearest seed is used.  Draws depend on the row alone, so reruns agree.

    Returns per row the ``carry`` columns (which may include the text), ``size`` (words, 0 for a
    null text), ``source_size``, ``target`` and ``copies``.  Rows with equal id, source and size
    share a draw.  A source without words has target 0 and copies 0.
    """
    scratch = Scratch(spark, "mixing")
    sizes = scratch.keep(docs.select("doc_id", "source", text_size().alias("size")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = scratch.keep(source_targets(sizes, scratch).withColumn("rate", rate)
                           .withColumn("fraction", F.col("rate") - F.floor("rate")))
    tried = [F.sum(F.when(_draw(F.lit(seed)) < F.col("fraction"), F.col("size")).otherwise(0)).alias(f"s{seed}")
             for seed in range(SEEDS)]
    drawn = _with_source(sizes, targets).groupBy("source").agg(*tried)
    misses = F.array(*(F.struct(F.abs(F.col(f"s{seed}") - F.col("fraction") * F.col("source_size")).alias("miss"),
                                F.lit(seed).alias("seed")) for seed in range(SEEDS)))
    chosen = scratch.keep(_with_source(drawn, targets).select(
        "source", "source_size", "target", "rate", "fraction", F.array_min(misses)["seed"].alias("seed")))
    extra = F.when(_draw(F.col("seed")) < F.col("fraction"), 1).otherwise(0)
    kept = {c: F.col(f"_row.{c}") for c in carry}
    rows = docs.select(F.struct(*carry).alias("_row"), "doc_id", "source", text_size().alias("size"))
    return _with_source(rows, chosen).select(
        *(column.alias(name) for name, column in kept.items()), "size", "source_size", "target",
        (F.floor("rate") + extra).cast("long").alias("copies"))


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join per-source values; this table is read from disk, so the planner broadcasts it if small."""
    named = sources.withColumnRenamed("source", "_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def repeat_rows(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """Emit each row of a mix as often as its ``copies`` say."""
    return mixed.withColumn("_copy", F.explode(F.expr("array_repeat(0, cast(copies as int))"))).select(*columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every row of ``documents``."""
    mixed = mix_sources(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
