"""Intermediate tables in the shared folder that the session names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bazaar.session import checkpoint_dir


class Scratch:
    """Tables of one run, each written as Parquet and read back.

    Writing cuts the lineage, so a lost executor costs only the current step,
    and gives the planner real sizes to choose joins by.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
        self.written: dict[int, str] = {}

    def keep(self, frame: DataFrame) -> DataFrame:
        path = f"{self.folder}/{len(self.written)}-{uuid.uuid4().hex[:8]}"
        frame.write.parquet(path)
        stored = self.spark.read.schema(frame.schema).parquet(path)
        self.written[id(stored)] = path
        return stored

    def drop(self, *frames: DataFrame) -> None:
        """Remove tables that this run wrote and no later step reads."""
        for frame in frames:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.written[id(frame)])
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
