"""An exact self-join of documents on the Jaccard similarity of their word shingles.

The join applies the pigeonhole principle to parity sketches (see `parity_sketch`): within a size
band, two matching sets differ in at most d segments, so their d + 1 rarest segments must overlap.

1. Prune sets with more than d unique segments, since they cannot match. This removes most sets.
2. Deduplicate identical sets, keeping one representative.
3. Assign each representative to the buckets of its d + 1 rarest segments. This excludes boilerplate
   shared by many documents.
4. Verify each set against its bucket leaders, which connects a cluster of near-duplicates in linear
   time.
5. Compare sets still disconnected from a bucket's leader with the whole bucket, first by Hamming
   distance and then exactly. This runs in tiles of bounded size and has no false negatives.

Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle
length forms a single shingle. Shingles are compared by their 64-bit hashes.

Edge cases: null text or text without words has an empty set and matches nothing, not even its
duplicates. Texts are never truncated. The threshold is inclusive. Rows with the same `doc_id` count
as one document, and rows with a null id are neither reported nor removed. Other columns are
ignored, and empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from rosterlake.llm import jaccard_tasks
from rosterlake.llm.arrays import select_document_bytes
from rosterlake.llm.components import connected_components
from rosterlake.llm.expressions import index_range
from rosterlake.llm.jaccard_tasks import JoinTasks
from rosterlake.llm.parity_sketch import Similarity
from rosterlake.llm.shared_keys import summarize_shared_keys
from rosterlake.llm.side_tables import (
    join_documents,
    semi_join_documents,
    anti_join_documents,
)
from rosterlake.operators.joins import lookup_join
from rosterlake.sources.scratch import materialize

# Approximate limits on the shingles and sets per block. A tile is a pair of blocks.
BLOCK_SHINGLES = 2_000_000
BLOCK_SETS = 500


@dataclass(frozen=True)
class SimilarPairs:
    """All matching pairs, with identical sets collapsed to one representative.

    Attributes:
        members: Each `doc_id` with its `n_shingles` and the `representative` of its set.
        pairs: Matching representatives as `doc_id` < `other_id`, with their `jaccard` similarity.
    """

    members: DataFrame
    pairs: DataFrame


@dataclass(frozen=True)
class _Index:
    """The output of steps 1 to 3. `spokes` holds set-to-leader edges with their bucket `keys`."""

    tasks: JoinTasks
    members: DataFrame
    sets: DataFrame
    spokes: DataFrame


def similarity_components(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the minimum id in its component."""
    index = _build_index(docs, similarity)
    leader_components = connected_components(_find_leader_links(index))
    edges = _with_component_labels(index.spokes, leader_components)
    remaining_links = _find_block_pair_links(index, edges, every_link=False)
    components = connected_components(
        remaining_links.select("doc_id", "other_id").union(leader_components)
    ).withColumnRenamed("doc_id", "representative")
    labelled = lookup_join(
        index.members, components, "representative", "left", spread_by="doc_id"
    )
    component_id = coalesce("component_id", "representative").alias("component_id")
    return labelled.select("doc_id", "n_shingles", component_id)


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> SimilarPairs:
    """Find all matching pairs of distinct sets. Output is quadratic in a cluster's size."""
    index = _build_index(docs, similarity)
    edges = index.spokes.withColumns(
        {"component_id": col("doc_id"), "is_open": lit(True)}
    )
    return SimilarPairs(
        index.members, _find_block_pair_links(index, edges, every_link=True).distinct()
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the rows with the minimum id in each connected component, preserving all columns."""
    components = similarity_components(docs, similarity)
    return anti_join_documents(
        docs, components.where(col("doc_id") != col("component_id"))
    )


def _build_index(docs: DataFrame, similarity: Similarity) -> _Index:
    tasks = JoinTasks(similarity)
    texts = select_document_bytes(docs)
    profiles = materialize(
        summarize_shared_keys(
            texts, tasks.entries, tasks.profiles, jaccard_tasks.PROFILE_SCHEMA
        ),
        "profiles",
    )
    # Prefer the set with the lowest share of unique segments as leader: it is the most central.
    rarity = shiftleft((col("lone_share") * 1000).cast("long"), 52)
    priority = rarity + shiftrightunsigned(xxhash64("doc_id"), 12)
    candidates = profiles.dropna(subset="lone_share").select(
        "doc_id", priority.alias("seniority")
    )
    candidate_texts = join_documents(texts, materialize(candidates, "suspects"))
    sets = materialize(
        candidate_texts.mapInArrow(tasks.sets, jaccard_tasks.SET_SCHEMA), "sets"
    )

    dedup_aggs = [F.min("doc_id").alias("representative"), count("*").alias("copies")]
    distinct_sets = materialize(
        sets.groupBy("digest").agg(*dedup_aggs), "distinct-sets"
    )
    representatives = distinct_sets.selectExpr("representative AS doc_id")
    representative_sets = semi_join_documents(sets, representatives).drop("digest")
    segments = representative_sets.mapInArrow(
        tasks.segments, jaccard_tasks.SEGMENT_SCHEMA
    )
    return _Index(
        tasks,
        _assign_representatives(profiles, sets, distinct_sets),
        representative_sets.select("doc_id", "shingles"),
        materialize(_build_leader_edges(segments), "spokes"),
    )


def _assign_representatives(
    profiles: DataFrame, sets: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    digests = sets.select("doc_id", "digest")
    assignments = lookup_join(
        digests,
        distinct_sets,
        "digest",
        "inner",
        spread_by="doc_id",
        counted_in="copies",
    )
    return (
        profiles.unionByName(assignments, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            coalesce(F.min("representative"), "doc_id").alias("representative"),
        )
    )


def _build_leader_edges(segments: DataFrame) -> DataFrame:
    buckets = materialize(
        segments.groupBy("key")
        .agg(count("*").alias("crowd"), min_by("doc_id", "seniority").alias("leader"))
        .where("crowd > 1"),
        "buckets",
    )
    shared_segments = lookup_join(
        segments.drop("seniority"),
        buckets,
        "key",
        "inner",
        spread_by="doc_id",
        counted_in="crowd",
    )
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        desc("crowd"), "key"
    )
    return (
        shared_segments.repartition("doc_id")
        .withColumn("place", dense_rank().over(frequency_window))
        .where(col("place") > col("spare"))
        .groupBy("doc_id", "leader")
        .agg(
            F.max("size").alias("size"),
            F.max("crowd").alias("crowd"),
            collect_set("key").alias("keys"),
        )
    )


def _find_leader_links(index: _Index) -> DataFrame:
    pairs = index.spokes.where(col("doc_id") != col("leader"))
    leaders = pairs.groupBy("doc_id").agg(collect_list("leader").alias("leaders"))
    member_sets = join_documents(index.sets, materialize(leaders, "leaders")).select(
        "doc_id", "shingles", explode("leaders").alias("leader")
    )
    leader_ids = pairs.selectExpr("leader AS doc_id").distinct()
    leader_sets = semi_join_documents(index.sets, leader_ids).toDF(
        "leader", "leader_shingles"
    )
    set_pairs = lookup_join(
        member_sets, leader_sets, "leader", "inner", spread_by="doc_id", keys_like=pairs
    )
    return set_pairs.mapInArrow(index.tasks.links_to_leaders, jaccard_tasks.LINK_SCHEMA)


def _with_component_labels(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Add each set's `component_id`, and flag `is_open` if its leader is in another component."""
    leader_components = components.toDF("leader", "leader_component")
    return (
        lookup_join(edges, leader_components, "leader", "left", spread_by="doc_id")
        .join(components, "doc_id", "left")
        .withColumn("component_id", coalesce("component_id", "doc_id"))
        .withColumn(
            "is_open", col("component_id") != coalesce("leader_component", "leader")
        )
    )


def _assign_blocks(edges: DataFrame) -> DataFrame:
    """Hash-partition edges into bounded blocks, for each leader with open (unresolved) edges.

    All members of a bucket are grouped under its leader. Open blocks are numbered first and must be
    compared with every block. Closed blocks are already connected to the leader, so they are only
    compared with the open ones. Each row is compared with the first `meets` blocks.
    """
    is_open = col("is_open")
    weight = greatest(col("size") / BLOCK_SHINGLES, lit(1 / BLOCK_SETS))
    closed_blocks = ceil(F.sum(when(~is_open, weight)))
    block_counts = materialize(
        edges.groupBy("leader")
        .agg(
            count("*").alias("spokes"),
            ceil(F.sum(when(is_open, weight))).alias("open_blocks"),
            when(F.sum(weight) > 1, closed_blocks).alias("closed_blocks"),
        )
        .dropna(subset="open_blocks"),
        "unsettled-leaders",
    )
    doc_hash = xxhash64("doc_id")
    first_closed = col("open_blocks")
    closed_block = when(~is_open, first_closed + pmod(doc_hash, "closed_blocks"))
    extra_blocks = coalesce(when(is_open, col("closed_blocks")), lit(0))
    return (
        lookup_join(
            edges,
            block_counts,
            "leader",
            "inner",
            spread_by="doc_id",
            counted_in="spokes",
        )
        .withColumn("block", coalesce(closed_block, pmod(doc_hash, "open_blocks")))
        .withColumn("meets", first_closed + extra_blocks)
    )


def _find_block_pair_links(
    index: _Index, edges: DataFrame, every_link: bool
) -> DataFrame:
    """Find matches in each candidate block pair. A match may repeat under several leaders."""
    assignments = (
        _assign_blocks(edges)
        .groupBy("doc_id", "component_id")
        .agg(collect_list(struct("leader", "block", "meets", "keys")).alias("places"))
    )
    tasks = index.tasks

    def compare_tile(tile: pa.Table) -> pa.Table:
        return tasks.links_in_tile(tile, every_link)

    return (
        join_documents(index.sets, materialize(assignments, "places"))
        .select("doc_id", "component_id", "shingles", inline("places"))
        .withColumn("other", explode(index_range(col("meets"))))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .groupBy("leader", "low", "high")
        .applyInArrow(compare_tile, jaccard_tasks.LINK_SCHEMA)
    )
