"""Connected components of an edge list, by iterative local contraction (Łącki et al., 2018)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from rosterlake.operators.joins import lookup_join
from rosterlake.sources.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node in the (`doc_id`, `other_id`) edge list with its component's minimum ID.

    In each round every node merges into the neighbour with the smallest hash, which shrinks the
    graph by a constant factor regardless of its diameter. High-degree nodes are pre-aggregated and
    salted, and every round is materialized to shared storage.
    """
    edges = materialize(links.select("doc_id", "other_id"), "links")
    parents_by_round = []
    while not edges.isEmpty():
        parents_by_round.append(
            materialize(_select_parents(edges, seed=len(parents_by_round)), "parents")
        )
        edges = materialize(_contract_edges(edges, parents_by_round[-1]), "links")
    if not parents_by_round:
        return edges.withColumnRenamed("other_id", "component_id")
    labels = parents_by_round.pop().withColumnRenamed("parent", "component_id")
    for parents in reversed(parents_by_round):
        parent_labels = labels.withColumnRenamed("doc_id", "parent")
        propagated = lookup_join(
            parents, parent_labels, "parent", "left", spread_by="doc_id"
        )
        label = coalesce("component_id", "parent").alias("component_id")
        labels = materialize(propagated.select("doc_id", label), "components")
    min_ids = labels.groupBy("component_id").agg(F.min("doc_id").alias("least"))
    relabelled = lookup_join(
        labels, min_ids, "component_id", "inner", spread_by="doc_id"
    )
    return materialize(
        relabelled.select("doc_id", col("least").alias("component_id")), "components"
    )


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    src_has_lower_hash = xxhash64(lit(seed), "doc_id") < xxhash64(lit(seed), "other_id")
    return (
        edges.select(
            explode(array("doc_id", "other_id")).alias("doc_id"),
            when(src_has_lower_hash, col("doc_id"))
            .otherwise(col("other_id"))
            .alias("parent"),
        )
        .groupBy("doc_id")
        .agg(min_by("parent", xxhash64(lit(seed), "parent")).alias("parent"))
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    with_src_parent = lookup_join(
        edges, parents, "doc_id", "inner", spread_by="other_id"
    ).select(
        col("other_id").alias("doc_id"),
        col("doc_id").alias("other_id"),
        col("parent").alias("other_parent"),
    )
    dst_ids = edges.select(col("other_id").alias("doc_id"))
    return (
        lookup_join(
            with_src_parent,
            parents,
            "doc_id",
            "inner",
            spread_by="other_id",
            keys_like=dst_ids,
        )
        .where(col("parent") != col("other_parent"))
        .select(
            least("parent", "other_parent").alias("doc_id"),
            greatest("parent", "other_parent").alias("other_id"),
        )
        .distinct()
    )
