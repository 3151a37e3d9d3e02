"""Tables kept in hash buckets, so that a change rewrites only the buckets it touches.

A store holds one or more tables.  Each version of it is a list of bucket
folders, one or more per bucket, and one catalog change publishes a new list, so all tables of a store
change together and a stop at any point leaves the version before.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.plans.warehouse import publish_folder, published_folder, run_folder

_BUCKET = "_bucket"


class BucketStore:
    """The current version of the store ``name``; ``buckets`` counts only when it is first written.

    Choose as many buckets as keep one at some hundred megabytes: a batch of
    fewer keys than buckets then reads and writes a small part of the table.
    """

    def __init__(self, spark: SparkSession, db: str, name: str, buckets: int = 64):
        self.spark, self.db, self.name = spark, db, name
        folder = published_folder(spark, db, name)
        self.listed: dict[tuple[str, int], list[str]] = {}
        # A few rows per table and bucket.
        for r in spark.read.parquet(f"{folder}/buckets").collect() if folder else []:
            self.listed.setdefault((r["table"], r["bucket"]), []).append(r["path"])
        self.buckets = int(self.listed.get(("", -1), [buckets])[0])

    def bucket_of(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame, key: str) -> list[int]:
        """The buckets that hold the keys of ``rows``."""
        return [r[0] for r in rows.select(self.bucket_of(key)).distinct().collect()]

    def read(self, table: str, schema: str, buckets: Iterable[int] | None = None) -> DataFrame:
        """All rows of a table, or those of some buckets; no rows where nothing was written yet."""
        wanted = range(self.buckets) if buckets is None else buckets
        return self.rows_of({(table, bucket): self.listed.get((table, bucket), []) for bucket in wanted}, schema)

    def rows_of(self, folders: dict[tuple[str, int], list[str]], schema: str) -> DataFrame:
        paths = [path for each in folders.values() for path in each]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def holds(self, table: str) -> bool:
        return any(name == table for name, _ in self.listed)

    def crowded(self, table: str, parts: int) -> list[int]:
        """The buckets whose rows lie in at least ``parts`` folders, as additions leave them."""
        return [bucket for (name, bucket), paths in self.listed.items() if name == table and len(paths) >= parts]

    def write(self, table: str, rows: DataFrame, key: str) -> dict[tuple[str, int], list[str]]:
        """Write rows in buckets of ``key`` without publishing them; returns their folders, for :meth:`publish`."""
        path = f"{run_folder(self.spark, self.name)}/{table}"
        # Rows of one key lie side by side, where its long text takes little room.
        rows.withColumn(_BUCKET, self.bucket_of(key)).hint("rebalance", _BUCKET).sortWithinPartitions(_BUCKET, key) \
            .write.option("compression", "zstd").partitionBy(_BUCKET).parquet(path)
        written = self.spark.read.schema(f"{_BUCKET} int").parquet(path).distinct().collect()
        return {(table, r[0]): [f"{path}/{_BUCKET}={r[0]}"] for r in written}

    def publish(self, listed: dict[tuple[str, int], list[str]]) -> None:
        """Make ``listed`` the folders of all tables and buckets, by one catalog change."""
        folder = run_folder(self.spark, self.name)
        listed = listed | {("", -1): [str(self.buckets)]}
        self.spark.createDataFrame([(*each, path) for each, paths in listed.items() for path in paths],
                                   "table string, bucket int, path string").coalesce(1).write.parquet(f"{folder}/buckets")
        publish_folder(self.spark, self.db, self.name, folder)
        self.listed = listed

    def replace(self, changes: dict[str, tuple[DataFrame, str, list[int]]],
                added: dict[tuple[str, int], list[str]] | None = None) -> None:
        """Publish a version in which, per table, ``(rows, key, buckets)`` take the place of those buckets.

        The folders ``added``, from :meth:`write`, come beside those that their buckets have.
        """
        listed = dict(self.listed)
        for table, (rows, key, buckets) in changes.items():
            written = self.write(table, rows, key)
            listed = {each: old for each, old in listed.items() if each[0] != table or each[1] not in buckets} | written
        for each, paths in (added or {}).items():
            listed[each] = listed.get(each, []) + paths
        self.publish(listed)
