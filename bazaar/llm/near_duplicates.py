"""Near-duplicate documents by an inverted join over MinHash signature coordinates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from bazaar.llm.components import connected_components
from bazaar.llm.scratch import Scratch
from bazaar.llm.texts import complete_runs, encoded, hash_words, mix, split_words, text_blocks

#: Coordinates of a signature, and how many must agree before full sets are compared.  Two texts
#: of similarity 0.8 agree in 25.6 of 32 on average, and in fewer than 14 about once in a million.
COORDINATES = 32
MATCHES = 14

#: A posting or a candidate group beyond these sizes is dealt out as pairs of tiles.
TILE_ROWS = 2048
TILE_SHINGLES = 4_000_000

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text_words: np.ndarray, width: int) -> np.ndarray:
    """Distinct sorted hashes of all ``width``-word windows; a shorter text is one window."""
    size = len(text_words)
    if not size:
        return np.empty(0, np.uint64)
    if size < width:
        width = size
    value = np.zeros(size - width + 1, np.uint64)
    for i in range(width):
        value = value * _STEP + text_words[i:size - width + 1 + i]
    return np.unique(mix(value + np.uint64(width)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The 32 upper bits of the smallest value of every permuted shingle hash."""
    smallest = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 1 << 15):
        permuted = mix(shingles[start:start + (1 << 15)] * _FACTORS[:, None])
        np.minimum(smallest, permuted.min(1), out=smallest)
    return (smallest >> np.uint64(32)).astype(np.uint32)


def shingle_features(docs: DataFrame, width: int) -> DataFrame:
    """Per document: ``doc_id``, ``row_key``, ``n_shingles``, ``set_id`` and ``signature``.

    ``set_id`` is a 64-bit digest of the whole shingle set, null where it is empty: texts with
    equal sets share it.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            bounds, ids, words = split_words(encoded(block.column("text")))
            hashed = hash_words(words)[ids]
            sets = [shingle_hashes(hashed[a:b], width) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), block.column("row_key"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([signature(s).view(np.int32) if len(s) else None for s in sets], pa.list_(pa.int32())),
            ], ["doc_id", "row_key", "n_shingles", "set_id", "signature"])

    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key")).mapInArrow(
        features, "doc_id long, row_key long, n_shingles long, set_id long, signature array<int>")


def _set_id(shingles: np.ndarray) -> int:
    total = np.add.reduce(mix(shingles + _STEP), keepdims=True) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def candidate_links(sets: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` that connect all sets whose signatures agree in ``MATCHES`` coordinates.

    Every set is posted under its coordinate-value pairs.  Values that no other set has are
    skipped, and so are sets with fewer than ``MATCHES`` shared values.  Two sets with
    ``MATCHES`` common values must meet in one of their rarest ones, so only this prefix of each
    set is merged; frequent values are thereby skipped wherever rarer ones decide.  Collisions
    are counted between members of a posting that earlier matches haven't connected yet, so a
    large group of near copies yields a few edges per member, not one per pair.
    """
    posted = sets.select("set_id", F.posexplode("signature").alias("coordinate", "value")).select(
        "set_id", (F.shiftleft(F.col("coordinate").cast("long"), 32)
                   + F.col("value").cast("long").bitwiseAND(F.lit(0xFFFFFFFF))).alias("post"))
    shared = posted.groupBy("post").agg(F.count("*").alias("members")).where("members > 1")
    rarest = (posted.join(shared, "post").groupBy("set_id")
              .agg(F.sort_array(F.collect_list(F.struct("members", "post"))).alias("posts"))
              .where(F.size("posts") >= MATCHES))
    prefix = rarest.join(sets.select("set_id", "signature"), "set_id").select(
        "set_id", "signature", F.explode(F.expr(f"slice(posts, 1, size(posts) - {MATCHES - 1})")).alias("p"))
    tiled = _tile_pairs(prefix.select("set_id", "signature", F.col("p.post").alias("key"),
                                      F.ceil(F.col("p.members") / TILE_ROWS).alias("tiles")))
    return tiled.repartition("run").sortWithinPartitions("run").mapInArrow(_matching, "a long, b long")


def _tile_pairs(frame: DataFrame) -> DataFrame:
    """Give each row the ``run`` ids of all tile pairs of its key that its tile belongs to."""
    tile = F.pmod(F.xxhash64("set_id"), F.col("tiles"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    return (frame.withColumn("tile", tile).withColumn("other", other)
            .withColumn("run", F.xxhash64("key", F.least("tile", "other"), F.greatest("tile", "other")))
            .drop("tile", "other", "tiles", "key"))


def _matching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in complete_runs(batches, "run"):
        if table.num_rows < 2:
            continue
        table = table.combine_chunks()
        runs = table.column("run").to_numpy()
        nodes = table.column("set_id").to_numpy()
        signatures = table.column("signature").chunk(0).flatten().to_numpy().reshape(-1, COORDINATES)
        ends = np.searchsorted(runs, runs, "right")
        label = np.arange(len(runs))
        found = []
        left = np.arange(len(runs))
        distance = 1
        while True:
            left = left[left + distance < ends[left]]
            if not len(left):
                break
            open_ = left[label[left] != label[left + distance]]
            equal = (signatures[open_] == signatures[open_ + distance]).sum(1)
            a = open_[equal >= MATCHES]
            if len(a):
                found.append((nodes[a], nodes[a + distance]))
                _merge_labels(label, a, a + distance)
            distance += 1
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(side)) for side in zip(*found)], ["a", "b"])


def _merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give both ends of every edge, and all that share their labels, one label."""
    parent = np.arange(len(label))
    while True:
        x, y = parent[label[a]], parent[label[b]]
        apart = x != y
        if not apart.any():
            break
        np.minimum.at(parent, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    label[:] = parent[label]


def confirmed_links(members: DataFrame, percent: int) -> DataFrame:
    """Edges ``(a, b)`` that connect, within each group, all sets that are truly similar.

    ``members`` holds ``(group, set_id, signature, shingles)``.  Starting from any set, all sets
    not reached yet are compared with it in full, those found join the search, and so on; a pair
    is passed over only when both ends are already connected or their signatures differ.
    """
    sizes = members.groupBy("group").agg(F.greatest(
        F.ceil(F.count("*") / TILE_ROWS), F.ceil(F.sum(F.length("shingles") / 8) / TILE_SHINGLES)).alias("tiles"))
    tiled = _tile_pairs(members.join(sizes, "group").withColumnRenamed("group", "key"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_runs(batches, "run"):
            if table.num_rows < 2:
                continue
            table = table.combine_chunks()
            runs = table.column("run").to_numpy()
            nodes = table.column("set_id").to_numpy()
            signatures = table.column("signature").chunk(0).flatten().to_numpy().reshape(-1, COORDINATES)
            stored = table.column("shingles").chunk(0)
            found = []
            for start in np.unique(runs, return_index=True)[1]:
                stop = np.searchsorted(runs, runs[start], "right")
                sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in stored[start:stop]]
                found += [(nodes[start + a], nodes[start + b])
                          for a, b in _similar(sets, signatures[start:stop], percent)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(side, pa.int64()) for side in zip(*found)], ["a", "b"])

    return tiled.repartition("run").sortWithinPartitions("run").mapInArrow(search, "a long, b long")


def _similar(sets: list[np.ndarray], signatures: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    unreached = np.arange(len(sets))
    while len(unreached):
        queue, unreached = [unreached[0]], unreached[1:]
        while queue and len(unreached):
            a = queue.pop()
            reached = np.zeros(len(unreached), bool)
            for i in np.flatnonzero((signatures[unreached] == signatures[a]).sum(1) >= MATCHES):
                b = unreached[i]
                small, large = sorted((len(sets[a]), len(sets[b])))
                if 100 * small < percent * large:
                    continue
                common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * common >= percent * (small + large - common):
                    reached[i] = True
                    yield a, b
            queue += list(unreached[reached])
            unreached = unreached[~reached]


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``percent`` similar.

    A-Z is lower-cased; words lie between ASCII white space; similarity is the size of the
    intersection over that of the union.  A text with fewer than ``width`` words is one shingle.
    Texts that are null or have no word are linked with nothing.  Exact copies of a set are
    joined as one class before any comparison, so they cost one row each.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id
    reachable by links), ``kept`` (the row bears that id), ``group_key`` (one value per group,
    null without words) and ``row_key`` (a hash of id and text).  Rows with a null doc_id are compared like others, but
    name a group only if no member has an id.
    """
    scratch = Scratch(spark, "near-duplicates")
    features = scratch.keep(shingle_features(docs, width))
    classes = scratch.keep(features.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"), F.min("signature").alias("signature")))
    groups = connected_components(scratch.keep(candidate_links(classes)), scratch)
    wanted = classes.join(groups, F.col("set_id") == F.col("node")).select(
        "first_doc", F.col("set_id").alias("wanted_set"), F.col("component").alias("group"))
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("first_doc"))).select(
        "text", "wanted_set", "group")
    links = scratch.keep(confirmed_links(_full_sets(texts, width).dropDuplicates(["set_id"]), percent))
    linked = connected_components(links, scratch)
    named = classes.select("set_id", "first_doc").join(linked, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "first_doc", F.coalesce("component", "set_id").alias("group_key"))
    names = named.groupBy("group_key").agg(F.min("first_doc").alias("name"))
    named = scratch.keep(named.join(names, "group_key").select("set_id", "group_key", "name"))
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("name"))
    return features.drop("signature").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"), "group_key", "row_key")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each near-duplicate group, and every text without words, repeated rows aside."""
    groups = near_duplicates(spark, docs, width, percent).where("kept")
    chosen = groups.groupBy("doc_id", "group_key").agg(F.min("row_key").alias("_row_key")).select("_row_key")
    rows = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    return rows.join(chosen.distinct(), "_row_key", "left_semi").dropDuplicates(["_row_key"]).select(*docs.columns)


def _full_sets(texts: DataFrame, width: int) -> DataFrame:
    """Shingle sets of the texts that really have the wanted set, as an id may recur on another text."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            bounds, ids, words = split_words(encoded(block.column("text")))
            hashed = hash_words(words)[ids]
            rows = []
            for a, b, wanted, group in zip(bounds[:-1], bounds[1:], block.column("wanted_set").to_pylist(),
                                           block.column("group").to_pylist()):
                shingles = shingle_hashes(hashed[a:b], width)
                if len(shingles) and _set_id(shingles) == wanted:
                    rows.append((group, wanted, signature(shingles).view(np.int32), shingles.tobytes()))
            if rows:
                group, wanted, signatures, stored = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group, pa.int64()), pa.array(wanted, pa.int64()),
                     pa.array(signatures, pa.list_(pa.int32())), pa.array(stored, pa.binary())],
                    ["group", "set_id", "signature", "shingles"])

    return texts.mapInArrow(sets, "group long, set_id long, signature array<int>, shingles binary")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, on shingles of four words."""
    return near_duplicates(spark, spark.read.parquet(f"{folder}/documents.parquet"), width=4)
