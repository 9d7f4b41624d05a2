"""Traversal of parent-child hierarchies of any depth, which may contain orphans or cycles.

Both operators use pointer jumping, so a chain of n edges takes about log2(n) iterations, each
producing at most one row per node. Every iteration is materialized to shared storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    try_sum,
    when,
)

from rosterlake.operators.joins import lookup_join, union_all
from rosterlake.sources.scratch import materialize

COMPLETE = "complete"
BROKEN = "broken"
CYCLE = "cycle"


def trace_to_root(edges: DataFrame) -> DataFrame:
    """Trace each (`node`, `parent`) row up to its root. Nodes must be unique.

    Returns:
        `node`; `status`, which is "complete" if the path ends at a node with no parent, "broken"
        if it ends at a dangling parent reference, and "cycle" if it never ends; `top`, the last
        node on the path; `depth`, the distance to it; and `in_cycle`, whether the node itself is
        part of a cycle.
    """
    initial_paths = materialize(
        edges.select(
            "node",
            col("node").alias("top"),
            lit(0).cast("bigint").alias("depth"),
            col("parent").alias("next"),
            when(isnull("parent"), COMPLETE).alias("status"),
        ),
        "walks",
    )
    # Only parent nodes need a full traversal. Leaf nodes then resolve in one more step.
    parents = initial_paths.select(col("next").alias("node")).distinct()
    parent_paths = _traverse_until_converged(
        initial_paths.join(parents, "node", "left_semi")
    )
    cycle_nodes = parent_paths.select(
        col("next").alias("node"), lit(True).alias("in_cycle")
    )
    is_resolved = isnotnull("status")
    return (
        _extend_paths(initial_paths, parent_paths)
        .join(cycle_nodes.dropna().distinct(), "node", "left")
        .select(
            "node",
            coalesce("status", lit(CYCLE)).alias("status"),
            when(is_resolved, col("top")).alias("top"),
            when(is_resolved, col("depth")).cast("int").alias("depth"),
            isnotnull("in_cycle").alias("in_cycle"),
        )
    )


def _traverse_until_converged(paths: DataFrame) -> DataFrame:
    """Double path lengths until every path has terminated or points to a node in a cycle.

    While acyclic paths remain open, at least one terminates per iteration. The set of nodes that
    cyclic paths point to shrinks until it contains exactly the cycle nodes.
    """
    counts = None
    while True:
        paths = materialize(_extend_paths(paths, paths), "walks")
        prev_counts = counts
        counts = paths.agg(count("next"), count_distinct("next")).first()
        if counts == prev_counts or counts[0] == 0:
            return paths


def _extend_paths(paths: DataFrame, next_paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the entry in `next_paths` that starts at its next node."""
    extensions = next_paths.select(
        col("node").alias("next"),
        struct("top", "depth", "next", "status").alias("rest"),
    )
    has_extension = isnotnull("rest")
    return lookup_join(paths, extensions, "next", "left", spread_by="node").select(
        "node",
        coalesce("rest.top", "top").alias("top"),
        coalesce(col("depth") + 1 + col("rest.depth"), "depth").alias("depth"),
        col("rest.next").alias("next"),
        when(has_extension, col("rest.status"))
        .otherwise(coalesce("status", lit(BROKEN)))
        .alias("status"),
    )


def subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum `measures` over each (`node`, `parent`) row and its descendants. Nodes must be unique.

    After k iterations, a node holds the totals for the top 2**k levels of its subtree and
    propagates them to its ancestor 2**k levels up. Contributions are partially aggregated before
    the shuffle, so large subtrees cause no skew, and the transitive closure is never built.

    Returns:
        `node`, the summed measures, and `height`, the distance to the deepest descendant. Nodes
        in or below a cycle are excluded.
    """
    totals = materialize(
        nodes.select("node", "parent", *measures, lit(0).alias("height")), "tree"
    )
    stride, pending_count = 1, None
    while True:
        totals = materialize(_propagate_totals(totals, measures, stride), "tree")
        prev_count = pending_count
        pending_count = totals.dropna(subset="parent").count()
        if pending_count in (0, prev_count):
            return totals.where("parent IS NULL").drop("parent")
        stride *= 2


def _propagate_totals(
    totals: DataFrame, measures: Sequence[str], stride: int
) -> DataFrame:
    ancestors = totals.select(
        col("node").alias("parent"), col("parent").alias("grandparent")
    )
    own_totals = lookup_join(
        totals, ancestors, "parent", "left", spread_by="node"
    ).select("node", "grandparent", *measures, "height", lit(True).alias("is_node"))
    contributions = totals.dropna(subset="parent").select(
        col("parent").alias("node"), *measures, (col("height") + stride).alias("height")
    )
    return (
        union_all([own_totals, contributions])
        .groupBy("node")
        .agg(
            F.max("grandparent").alias("parent"),
            # Only totals accumulating in a cycle can overflow, and those are dropped at the end.
            *(try_sum(name).alias(name) for name in measures),
            F.max("height").alias("height"),
            F.max("is_node").alias("is_node"),
        )
        .where("is_node")
        .drop("is_node")
    )
