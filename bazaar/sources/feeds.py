"""Lazy access to the eight feeds stored as Parquet under one folder.

``read_feeds(spark, root)`` returns a mapping whose values are created on
first use, so a job only scans the feeds it reads, and Catalyst prunes the
columns and pushes filters into each scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from bazaar.schemas import FEED_SCHEMAS, FEEDS


class Feeds(Mapping[str, DataFrame]):
    """A read-only mapping of feed name to DataFrame, read on demand."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in FEED_SCHEMAS:
            raise KeyError(name)
        if name not in self._cache:
            # The declared schema is given to the reader, so no file footer is
            # read to infer it and columns come in declared order and types.
            self._cache[name] = self.spark.read.schema(FEED_SCHEMAS[name]) \
                .format(self.fmt).load(self.path(name))
        return self._cache[name]

    def __iter__(self) -> Iterator[str]:
        return iter(FEEDS)

    def __len__(self) -> int:
        return len(FEEDS)


def read_feeds(spark: SparkSession, root: str) -> Feeds:
    """The feeds stored as ``<root>/<feed>.parquet``."""
    return Feeds(spark, root)


def read_changes(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """The dated address records of ``customer`` or ``seller``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{entity}_changes.parquet")


def feeds_from_frames(frames: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Give caller-built DataFrames (tests, streams, staged CSV) the feed shape."""
    out = {}
    for name, df in frames.items():
        out[name] = df.select(
            *[df[f.name].cast(f.dataType).alias(f.name) for f in FEED_SCHEMAS[name].fields])
    return out
