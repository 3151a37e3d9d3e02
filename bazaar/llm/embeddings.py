"""Near-duplicate embeddings by quantised tile products with exact error bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from bazaar.llm.components import connected_components
from bazaar.llm.near_duplicates import _merge_labels
from bazaar.llm.scratch import Scratch
from bazaar.llm.texts import complete_runs

TILE_ROWS = 4096
STRIP_ROWS = 256
EXACT_PAIRS = 1 << 16
#: Rounding of the single-precision steps, far above what they can add up to.
ROUNDING = 1e-4


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes, scale, length of the decoded vector and length of its error, per unit vector."""
    scale = np.abs(unit).max(1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    decoded = codes * scale[:, None]
    return codes, scale, np.linalg.norm(decoded, axis=1), np.linalg.norm(unit - decoded, axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs whose cosine, in double precision, reaches the threshold.

    For unit vectors x = x' + e and y = y' + f with decoded x' and y', the product xy exceeds x'y'
    by at most |x'||f| + |e|.  Only pairs that this bound leaves open are multiplied exactly.
    """
    length_left, length_right = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    codes, scale, decoded, error = quantise(left / length_left[:, None])
    codes_right, scale_right, _, error_right = quantise(right / length_right[:, None])
    # Sums of int8 products stay below 2**24 up to 1,040 dimensions, so this product is exact.
    across = codes_right.astype(np.float32).T
    for start in range(0, len(left), STRIP_ROWS):
        strip = slice(start, start + STRIP_ROWS)
        product = codes[strip].astype(np.float32) @ across
        product *= scale[strip, None].astype(np.float32)
        product *= scale_right.astype(np.float32)
        product += (decoded[strip, None] * error_right + error[strip, None]).astype(np.float32)
        a, b = np.nonzero(product >= threshold - ROUNDING)
        for i in range(0, len(a), EXACT_PAIRS):
            x, y = a[i:i + EXACT_PAIRS] + start, b[i:i + EXACT_PAIRS]
            cosine = np.einsum("ij,ij->i", left[x], right[y]) / (length_left[x] * length_right[y])
            yield x[cosine >= threshold], y[cosine >= threshold]


def _tile_links(threshold: float):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_runs(batches, "run"):
            if not table.num_rows:
                continue
            table = table.combine_chunks()
            runs = table.column("run").to_pylist()
            starts = [0, *(i for i in range(1, len(runs)) if runs[i] != runs[i - 1]), len(runs)]
            for a, b in zip(starts[:-1], starts[1:]):
                yield _links_of_run(table.slice(a, b - a), threshold)

    return links


def _links_of_run(table: pa.Table, threshold: float) -> pa.RecordBatch:
    """Links counted per vector, and an edge to the first vector that its links lead to."""
    nodes, copies = (table.column(c).to_numpy() for c in ("node", "copies"))
    low = table.column("low").to_numpy(zero_copy_only=False)
    vectors = np.array(table.column("embedding").to_pylist(), np.float64)
    first = np.flatnonzero(low)
    second = np.flatnonzero(~low)
    within = not len(second)
    count = np.zeros(len(nodes), np.int64)
    label = np.arange(len(nodes))
    if within:
        second = first
    for x, y in close_pairs(vectors[first], vectors[second], threshold) if len(first) and len(second) else ():
        x, y = first[x], second[y]
        np.add.at(count, x, np.where(x == y, 0, copies[y]))
        if not within:
            np.add.at(count, y, copies[x])
        apart = label[x] != label[y]
        _merge_labels(label, x[apart], y[apart])
    used = count > 0
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes[used]), pa.array(nodes[label[used]]), pa.array(count[used])], ["a", "b", "links"])


def similar_vectors(spark: SparkSession, vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``, and group them by links.

    Equal vectors of a label become one row with a number of copies first.  Each label is cut into
    tiles of about 4,096 rows, and every pair of tiles is one unit of work, so a large label is
    spread over many tasks.  A unit returns counts and a spanning set of links, never all pairs.
    The work grows with the square of a label's distinct vectors.

    Returns per row ``vec_id``, ``n_links`` (rows linked directly), ``component_id`` (smallest
    vec_id reachable) and ``kept`` (the row bears that id).  Rows with a null label, or whose
    vector is null, empty, zero or has a null or non-finite part, link with nothing.
    """
    scratch = Scratch(spark, "similar-vectors")
    parts = F.col("embedding")
    usable = (F.col("label").isNotNull() & F.exists(parts, lambda v: v != 0)
              & F.forall(parts, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    rows = vectors.select("vec_id", F.when(usable, F.xxhash64("label", "embedding")).alias("node"),
                          "label", "embedding")
    classes = scratch.keep(rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")))
    tiles = classes.groupBy("label", F.size("embedding").alias("size")).agg(
        F.ceil(F.count("*") / TILE_ROWS).alias("tiles"))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles"))
    units = (classes.withColumn("size", F.size("embedding")).join(tiles, ["label", "size"])
             .withColumn("tile", tile)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
             .select("node", "copies", "embedding", (F.col("tile") <= F.col("other")).alias("low"),
                     F.concat_ws("/", "label", "size", F.least("tile", "other"), F.greatest("tile", "other"))
                     .alias("run")))
    found = scratch.keep(units.repartition("run").sortWithinPartitions("run").mapInArrow(
        _tile_links(threshold), "a long, b long, links long"))
    linked = connected_components(found.select("a", "b"), scratch)
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = (classes.select("node", "copies", "first_id").join(linked, "node", "left").join(counts, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    names = named.groupBy("component").agg(F.min("first_id").alias("name"))
    named = scratch.keep(named.join(names, "component").select(
        "node", "name", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("name"))
    return rows.select("vec_id", "node").join(named, "node", "left").select(
        "vec_id", F.coalesce("links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return similar_vectors(spark, spark.read.parquet(f"{folder}/embeddings.parquet"))
