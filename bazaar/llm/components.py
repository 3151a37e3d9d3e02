"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from bazaar.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Name every node of ``edges(a, b)`` by the smallest node it can reach.

    Each pass hooks a node to its smallest smaller neighbour, flattens the
    resulting trees by pointer jumping, and replaces both ends of every edge by
    their roots, so the edge table shrinks until none is left.  All steps are
    joins and aggregations of tables as large as the remaining edges.

    Returns ``(node, component)``, one row per node with an edge; loops and
    repeated edges count for nothing, edges with a null end are ignored.
    """
    rest = scratch.keep(_ordered(edges))
    names = None
    while not rest.isEmpty():
        hooks = scratch.keep(rest.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root")))
        while True:
            upper = hooks.select(F.col("node").alias("root"), F.col("root").alias("higher"))
            jumped = scratch.keep(hooks.join(upper, "root", "left").select(
                "node", F.coalesce("higher", "root").alias("root"), F.col("higher").isNotNull().alias("moved")))
            flat = jumped.where("moved").isEmpty()
            scratch.drop(hooks)
            hooks = jumped
            if flat:
                break
        roots = hooks.select("node", "root")
        if names is None:
            renamed = roots.select("node", F.col("root").alias("component"))
        else:
            renamed = _renamed(names, roots, "component").unionByName(
                roots.select("node", F.col("root").alias("component")).join(names, "node", "left_anti"))
        renamed = scratch.keep(renamed)
        left = scratch.keep(_ordered(_renamed(_renamed(rest, roots, "a"), roots, "b")))
        scratch.drop(rest, hooks, *([names] if names is not None else []))
        rest, names = left, renamed
    if names is None:
        return rest.select(F.col("a").alias("node"), F.col("b").alias("component"))
    tops = names.select(F.col("component").alias("node"), "component").distinct()
    return names.unionByName(tops)


def _ordered(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _renamed(frame: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    """Replace a node in ``column`` by its root where it has one."""
    to = roots.select(F.col("node").alias(column), F.col("root").alias("_root"))
    return frame.join(to, column, "left").withColumn(column, F.coalesce("_root", column)).drop("_root")
