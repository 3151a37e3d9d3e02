"""Global row positions and n-tiles without a single-task window.

``Window.orderBy(...)`` with no partition sorts every row in one task.  Here
rows are range-partitioned on the sort columns (Spark samples the keys to
choose balanced, order-preserving ranges), each range is counted, the counts
become starting offsets in a table with one row per range, and each row's
global position is its range offset plus its ``row_number`` inside the range.
The sort columns must end in a unique tie-breaker so that ranges can split
any run of equal leading values.  The range-partitioned rows are
checkpointed to the session's checkpoint folder: range ids are then fixed
(a recomputation could otherwise sample different boundaries), the input is
computed once although it is read twice, and lineage stays short when
positions are chained.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import checkpoint_dir

_RANGE = "_rank_range"
_OFFSET = "_rank_offset"
_TOTAL = "_rank_total"


def with_global_position(df: DataFrame, order_by: Sequence[Column], position: str,
                         total: str | None = None, ranges: int | None = None) -> DataFrame:
    """Add ``position`` (1..N in ``order_by`` order) and optionally ``total`` (N)."""
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    staged = df.repartitionByRange(n, *order_by).withColumn(_RANGE, F.spark_partition_id()) \
        .checkpoint()
    counts = staged.groupBy(_RANGE).count()
    # At most ``n`` rows: one per range.
    before = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _RANGE,
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias(_OFFSET),
        F.sum("count").over(Window.partitionBy(F.lit(1))).alias(_TOTAL))
    within = Window.partitionBy(_RANGE).orderBy(*order_by)
    out = staged.join(F.broadcast(offsets), _RANGE).withColumn(
        position, (F.col(_OFFSET) + F.row_number().over(within)).cast("long"))
    if total:
        out = out.withColumn(total, F.col(_TOTAL).cast("long"))
    return out.drop(_RANGE, _OFFSET, _TOTAL)


def ntile_of(position: Column, total: Column, tiles: int) -> Column:
    """The ``ntile(tiles)`` group (1-based) of a 1-based position among ``total`` rows.

    Groups are consecutive, their sizes differ by at most one, and earlier
    groups are the larger ones -- the SQL ``ntile`` rule.
    """
    small = F.floor(total / F.lit(tiles))
    big_groups = total - small * F.lit(tiles)
    big_rows = big_groups * (small + 1)
    return F.when(position <= big_rows, F.ceil(position / (small + 1))) \
        .otherwise(big_groups + F.ceil((position - big_rows) / small)).cast("int")


def rank_by(df: DataFrame, value: str, tie: str, name: str, descending: bool = True) -> DataFrame:
    """SQL ``rank()`` by ``value``: 1 + the number of rows with a strictly better value.

    Positions come from :func:`with_global_position`; rows sharing a value
    take the smallest position among them, found by a grouped minimum and
    joined back, so no single window holds a large tie.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    positioned = with_global_position(df, [order, F.col(tie).asc()], "_rank_pos")
    firsts = positioned.groupBy(value).agg(F.min("_rank_pos").alias(name))
    return positioned.join(firsts, positioned[value].eqNullSafe(firsts[value]), "inner") \
        .drop(firsts[value]).drop("_rank_pos").withColumn(name, F.col(name).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order_by: list[Column], k: int,
                    rank_name: str, spread_by: str, spread: int = 64) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order_by``, numbered 1..k.

    Two rounds: rows are first split by a hash of ``spread_by`` into
    ``spread`` sub-groups and each keeps its own top ``k``; the survivors
    (at most ``k * spread`` per group) are ranked again per group.  A group
    holding a large share of rows is thus sorted by many tasks, not one.
    """
    sub = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(spread))
    staged = df.withColumn("_topk_sub", sub)
    first = Window.partitionBy(*group, "_topk_sub").orderBy(*order_by)
    survivors = staged.withColumn("_topk_n", F.row_number().over(first)) \
        .where(F.col("_topk_n") <= k).drop("_topk_n", "_topk_sub")
    final = Window.partitionBy(*group).orderBy(*order_by)
    return survivors.withColumn(rank_name, F.row_number().over(final).cast("int")) \
        .where(F.col(rank_name) <= k)
