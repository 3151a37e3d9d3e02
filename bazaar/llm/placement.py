"""Placing rows on shards through a permutation-filled lookup table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Prime number of slots, at least a hundred for each shard.
SLOTS = 65_537
SHARDS = 64


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """Index of the shard that owns each slot.

    Every shard has a preference order over all slots, the multiples of a step from an offset, both
    hashed from its name.  Shards take turns claiming their most preferred free slot until none is
    left, so shares differ by one slot at most, and removing a shard moves few other slots.
    """
    import xxhash

    owner = [-1] * slots
    steps = [xxhash.xxh64_intdigest(name, 1) % (slots - 1) + 1 for name in shards]
    wanted = [xxhash.xxh64_intdigest(name, 2) % slots for name in shards]
    claimed = 0
    while True:
        for shard, step in enumerate(steps):
            slot = wanted[shard]
            while owner[slot] >= 0:
                slot = (slot + step) % slots
            owner[slot] = shard
            wanted[shard] = (slot + step) % slots
            claimed += 1
            if claimed == slots:
                return owner


def slot_of(rows: DataFrame, key: str, spread: list[str], slots: int = SLOTS) -> Column:
    """Slot by hash of the key; rows with a null key are spread by their other columns."""
    other = F.xxhash64(F.lit("null key"), *spread)
    return F.pmod(F.when(F.col(key).isNull(), other).otherwise(F.xxhash64(key)), F.lit(slots)).cast("int")


def place_rows(spark: SparkSession, rows: DataFrame, key: str, shards: list[str],
               spread: list[str] = [], slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` (a name of ``shards``) to every row.

    The table has ``slots`` rows whatever the data's size, so it is broadcast, and a placement is
    one hash and one lookup.  Rows with equal keys share a shard; rows with a null key are spread
    by the hash of the ``spread`` columns.  Columns named slot or shard are replaced.
    """
    if len(set(shards)) != len(shards) or not 0 < 100 * len(shards) <= slots:
        raise ValueError("give distinct shard names, and at least a hundred slots for each")
    owners = ",".join(map(str, fill_slots(shards, slots)))
    names = F.array(*map(F.lit, shards))
    table = spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner")).select(
        "slot", F.get(names, F.col("owner").cast("int")).alias("shard"))
    return rows.drop("shard").withColumn("slot", slot_of(rows, key, spread, slots)).join(F.broadcast(table), "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every row of ``documents`` among 64."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    shards = [f"shard-{i:03d}" for i in range(SHARDS)]
    placed = place_rows(spark, docs, "doc_id", shards, ["source", "lang", "n_chars"])
    return placed.select("doc_id", "slot", "shard")
