"""Session construction and the shared folders a job may write to.

Jobs read two locations from the session rather than inventing their own:

* ``spark.checkpoint.dir`` -- a folder every executor can reach; used to cut
  lineage of iterative jobs with ``DataFrame.checkpoint()``.
* ``spark.bazaar.outputDir`` -- where jobs that write files (CSV exports,
  reports, deduplicated copies, streaming sinks) put them.  When unset, a
  ``bazaar`` folder under ``spark.sql.warehouse.dir`` is used, which on a
  cluster is the shared warehouse location.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.bazaar.outputDir"

# Settings the jobs are written for: adaptive execution re-plans joins and
# coalesces partitions at run time, skew-join splitting handles hot keys, and
# all timestamps are zone-free wall-clock values.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (deduplication keys, join buffers) can outgrow memory;
    # RocksDB keeps it on local disk and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def cluster_conf(largest_shuffle_bytes: int, total_cores: int,
                 target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition sizing for a cluster run.

    The initial shuffle partition count gives the largest shuffle about
    ``target_partition_bytes`` per partition (and at least two waves of
    tasks); adaptive execution then coalesces the smaller shuffles towards
    the same advisory size and splits partitions more than five times the
    median.  File splits of the same size keep scan tasks in step.
    """
    partitions = max(2 * total_cores, -(-largest_shuffle_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }


def build_session(master: str = "local[*]", app_name: str = "bazaar",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.sql.warehouse.dir", None) or "spark-warehouse"
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """The folder under which jobs write files; see the module docstring."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return _warehouse_root(spark) + "/bazaar"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def shared_root(spark: SparkSession) -> str:
    """The folder for intermediate data that all executors reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a folder under the
    warehouse location.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors reach")
    return _warehouse_root(spark) + "/_checkpoints"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return this session's checkpoint folder, registering one under the shared root if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(shared_root(spark))
    return sc.getCheckpointDir()


def unique_suffix() -> str:
    """A fresh name component for folders written by one run of a job."""
    return f"{os.getpid()}-{uuid.uuid4().hex[:12]}"
