"""Approximate maximum inner product search over balanced posting lists (Chen et al., 2021).

Balanced cluster centroids are fitted on a bounded sample and linked into a graph that every task
holds in memory. Each vector is assigned to its nearest posting list and, if it lies near a cluster
boundary, replicated to several more. A query probes the lists whose centroids are within a ratio of
the distance to its nearest centroid. That ratio is tuned by measuring recall against brute-force
search on a sample of the queries.

To reduce inner product search to nearest neighbour search, vectors are augmented with one extra
component that gives them all the same norm. This is used only for routing: scores are computed
exactly from the original vectors. A list that is too large for one task, or is probed by very many
queries, is split across tasks and still searched in full.

Edge cases: vectors that are null, zero, contain a null or non-finite component, have a null id, or
differ from the most common dimension are excluded, both as queries and as candidates. Rows are
deduplicated by `vec_id`. Score ties are broken by the smaller id. Other columns are ignored, and
the result is empty if there are no vectors or no queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    size,
    sqrt,
    xxhash64,
)

from rosterlake.llm.arrays import lengths_to_offsets, to_lists
from rosterlake.llm.centroid_graph import (
    CentroidGraph,
    CentroidMatches,
    fit_balanced_centroids,
)
from rosterlake.llm.expressions import index_range
from rosterlake.llm.inner_products import (
    PARTIAL_TOP_K_SCHEMA,
    top_k_in_block,
    exact_neighbours,
    to_embedding_matrix,
    merge_top_k,
    filter_valid_vectors,
)
from rosterlake.llm.sampling import bounded_sample, approximate_sample
from rosterlake.sources.literals import literal_table
from rosterlake.sources.scratch import materialize

TARGET_RECALL = 0.96
TUNING_SAMPLE_SIZE = 300
# Approximate number of postings and of queries compared in a single task.
SEGMENT_VECTORS = 2_048
BLOCK_QUERIES = 2_048


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for building a vector index.

    Attributes:
        list_size: Target number of vectors per cluster, before replication.
        max_lists: Maximum number of posting lists, which bounds the graph size. Once it is
            reached, lists grow longer instead.
        max_sample: Maximum number of vectors used to fit the centroids.
        closure_ratio: A vector is replicated to clusters within this ratio of its minimum squared
            distance to a centroid.
        max_replicas: Maximum number of posting lists per vector.
    """

    list_size: int = 128
    max_lists: int = 16_384
    max_sample: int = 131_072
    closure_ratio: float = 1.15
    max_replicas: int = 4


@dataclass(frozen=True)
class VectorIndex:
    """A centroid graph and the assignment of vectors to its posting lists.

    Attributes:
        dimension: Embedding dimension.
        graph: Graph of the cluster centroids.
        vectors: One row per `vec_id` with its `embedding` and its `lists`, nearest first.
        list_sizes: Number of postings in each list.
        home_sizes: Number of postings in each list for which it is the primary (nearest) list.
    """

    dimension: int
    graph: CentroidGraph
    vectors: DataFrame
    list_sizes: np.ndarray
    home_sizes: np.ndarray


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Build an index over `vectors` and search it. Both inputs need `vec_id` and `embedding`.

    Returns:
        `query_id`, `rank` (1-based), `vec_id` and `score` for the top `k` matches found per query,
        or for all candidates if there are fewer. A query is never matched with its own id.
    """
    index = build_index(vectors, settings)
    if index is None:
        schema = "query_id: long, rank: int, vec_id: long, score: double"
        return literal_table(vectors.sparkSession, [], schema)
    ratio, _ = tune_ratio(index, queries, k, target_recall)
    return search(index, queries, k, ratio)


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex | None:
    """Fit centroids and assign valid vectors to posting lists. Return None if none are valid."""
    valid_df = filter_valid_vectors(vectors)
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    stats = (
        valid_df.groupBy(size("embedding").alias("dimension"))
        .agg(count("*").alias("rows"), sqrt(F.max(squared_norm)).alias("max_norm"))
        .orderBy(desc("rows"), "dimension")
        .first()
    )
    if stats is None:
        return None
    dimension, _, max_norm = stats
    valid_df = _deduplicate_vectors(valid_df, dimension)
    row_count = valid_df.count()
    sample = _sample(valid_df, settings.max_sample, row_count)
    num_lists = min(-(-row_count // settings.list_size), settings.max_lists)
    points = _augment_to_unit_norm(to_embedding_matrix(sample, dimension) / max_norm)
    graph = CentroidGraph.over(fit_balanced_centroids(points, num_lists))

    def select_lists(matrix: np.ndarray) -> CentroidMatches:
        return graph.closure(
            _augment_to_unit_norm(matrix / max_norm),
            settings.closure_ratio,
            settings.max_replicas,
        )

    postings = materialize(
        _with_lists(valid_df, dimension, graph.batch_size, select_lists), "postings"
    )
    list_sizes, home_sizes = _count_rows_per_list(postings, len(graph.centroids))
    return VectorIndex(dimension, graph, postings, list_sizes, home_sizes)


def tune_ratio(
    index: VectorIndex, queries: DataFrame, k: int, target_recall: float = TARGET_RECALL
) -> tuple[float, float]:
    """Return the smallest tested ratio that meets the target on sampled queries, and its recall."""
    if not 0 < target_recall <= 1:
        raise ValueError("target_recall must be above 0 and at most 1")
    valid_queries = _deduplicate_vectors(filter_valid_vectors(queries), index.dimension)
    sample = _sample(valid_queries, TUNING_SAMPLE_SIZE, valid_queries.count())
    exact_df = exact_neighbours(index.vectors.drop("lists"), sample, index.dimension, k)
    ground_truth = (
        index.vectors.join(broadcast(exact_df), "vec_id")
        .select("query_id", "lists")
        .collect()
    )
    slack = 0.01
    while True:
        select_probes = _make_probe_selector(
            index.graph, index.home_sizes, k, 1 + slack
        )
        probed_lists = {
            row["vec_id"]: set(row["lists"])
            for batch in _assign_lists(
                sample.to_batches(),
                index.dimension,
                index.graph.batch_size,
                select_probes,
            )
            for row in batch.select(["vec_id", "lists"]).to_pylist()
        }
        miss_count = sum(
            probed_lists[query_id].isdisjoint(lists) for query_id, lists in ground_truth
        )
        recall = 1 - miss_count / max(len(ground_truth), 1)
        if recall >= target_recall:
            return 1 + slack, recall
        slack *= 1.1 if recall > target_recall - 0.1 else 1.4


def search(index: VectorIndex, queries: DataFrame, k: int, ratio: float) -> DataFrame:
    """Search the lists within `ratio` of each query's minimum squared distance to a centroid."""
    if k < 1:
        raise ValueError("k must be at least 1")
    dimension = index.dimension
    valid_queries = _deduplicate_vectors(filter_valid_vectors(queries), dimension)
    select_probes = _make_probe_selector(index.graph, index.home_sizes, k, ratio)
    probes = materialize(
        _with_lists(valid_queries, dimension, index.graph.batch_size, select_probes),
        "probes",
    )
    partition_plan = broadcast(_plan_list_partitions(index, probes))

    def join_partition_plan(rows: DataFrame) -> DataFrame:
        return rows.withColumn("list", explode("lists")).join(partition_plan, "list")

    def hash_bucket(count_col: str) -> Column:
        return pmod(xxhash64("vec_id"), count_col).cast("int")

    def explode_buckets(count_col: str) -> Column:
        return explode(index_range(col(count_col)))

    def assign_tiles(rows: DataFrame, segment: Column, block: Column) -> DataFrame:
        bucketed_df = (
            join_partition_plan(rows)
            .withColumn("segment", segment)
            .withColumn("block", block)
        )
        partition_id = col("first_part") + col("segment")
        return bucketed_df.select(
            partition_id.alias("part"), "block", "vec_id", "embedding"
        )

    def search_tile(
        key: tuple[pa.Scalar, ...], postings: pa.Table, query_block: pa.Table
    ) -> pa.Table:
        return top_k_in_block(query_block, postings, dimension, k, key[0].as_py())

    tiled_postings = assign_tiles(
        index.vectors, hash_bucket("segments"), explode_buckets("blocks")
    )
    tiled_queries = assign_tiles(
        probes, explode_buckets("segments"), hash_bucket("blocks")
    )
    tiles = tiled_postings.groupBy("part", "block").cogroup(
        tiled_queries.groupBy("part", "block")
    )
    return merge_top_k(tiles.applyInArrow(search_tile, PARTIAL_TOP_K_SCHEMA), k)


def _deduplicate_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    matching_df = vectors.where(size("embedding") == dimension)
    return matching_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _sample(vectors: DataFrame, limit: int, row_count: int) -> pa.Table:
    """Sample `limit` vectors, or all if fewer. The first pass oversamples to avoid a shortfall."""
    oversampled_df = approximate_sample(vectors, "vec_id", 2 * limit + 100, row_count)
    return bounded_sample(oversampled_df, "vec_id", limit).toArrow()


def _augment_to_unit_norm(scaled: np.ndarray) -> np.ndarray:
    """Append a component that gives each vector unit norm. Input norms must be at most one."""
    extra_component = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
    return np.column_stack([scaled, extra_component]).astype(np.float32)


def _make_probe_selector(
    graph: CentroidGraph, home_sizes: np.ndarray, k: int, ratio: float
) -> Callable[[np.ndarray], CentroidMatches]:
    """Build a selector for the lists within `ratio`, plus enough to cover `k` other vectors."""

    def select_probes(matrix: np.ndarray) -> CentroidMatches:
        points = _augment_to_unit_norm(
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        )
        beam_width = 16
        while True:
            matches = graph.search(points, ratio, beam_width)
            sizes = home_sizes[matches.centroid]
            if np.bincount(matches.point, sizes).min() > k or beam_width >= len(
                home_sizes
            ):
                break
            beam_width *= 4
        offsets = lengths_to_offsets(sizes)[:-1]
        count_in_nearer_lists = offsets - offsets[np.arange(len(sizes)) - matches.place]
        return matches.where(matches.within(ratio) | (count_in_nearer_lists <= k))

    return select_probes


def _assign_lists(
    batches: Iterator[pa.RecordBatch],
    dimension: int,
    batch_size: int,
    select_lists: Callable[[np.ndarray], CentroidMatches],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            chunk = batch.slice(start, batch_size)
            matches = select_lists(to_embedding_matrix(chunk, dimension))
            offsets = lengths_to_offsets(
                np.bincount(matches.point, minlength=chunk.num_rows)
            )
            yield chunk.append_column(
                "lists", to_lists(matches.centroid.astype(np.int32), offsets)
            )


def _with_lists(
    rows: DataFrame,
    dimension: int,
    batch_size: int,
    select_lists: Callable[[np.ndarray], CentroidMatches],
) -> DataFrame:
    schema = (
        f"vec_id long, embedding {dict(rows.dtypes)['embedding']}, lists array<int>"
    )
    return rows.mapInArrow(
        lambda batches: _assign_lists(batches, dimension, batch_size, select_lists),
        schema,
    )


def _count_rows_per_list(rows: DataFrame, num_lists: int) -> np.ndarray:
    """Count the total and the primary (nearest-list) assignments for each posting list."""
    grouped = rows.select(posexplode("lists")).groupBy("col")
    counts = np.zeros((2, num_lists), np.int64)
    for list_id, *list_counts in grouped.agg(
        count("*"), count_if(col("pos") == 0)
    ).collect():
        counts[:, list_id] = list_counts
    return counts


def _plan_list_partitions(index: VectorIndex, probes: DataFrame) -> DataFrame:
    """Return one row per list with its number of posting `segments` and query `blocks`."""
    segments = -(-index.list_sizes // SEGMENT_VECTORS)
    blocks = -(-_count_rows_per_list(probes, len(segments))[0] // BLOCK_QUERIES)
    plan = np.column_stack(
        [np.arange(len(segments)), segments, blocks, lengths_to_offsets(segments)[:-1]]
    )
    rows = (
        dict(zip(("list", "segments", "blocks", "first_part"), row))
        for row in plan.tolist()
    )
    schema = "list: int, segments: int, blocks: int, first_part: long"
    return literal_table(probes.sparkSession, rows, schema)
