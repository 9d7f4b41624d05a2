"""Exact inner-product search within vector blocks, and top-k merging across blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    flatten,
    floor,
    forall,
    get,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    zip_with,
)

from rosterlake.llm.arrays import lengths_to_offsets, to_lists

PARTIAL_TOP_K_SCHEMA = (
    "query_id long, part long, vec_ids array<long>, scores array<double>"
)

_QUERY_BATCH_SIZE = 256
_MERGE_FAN_IN = 1_024


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding`, dropping null ids and null, zero or non-finite vectors."""
    embedding = col("embedding")
    is_finite = forall(embedding, lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists(embedding, lambda value: value != 0)
    valid_vectors = vectors.where(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_vectors.select(col("vec_id").cast("long"), "embedding")


def to_embedding_matrix(rows: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    """Convert the `embedding` column to a float64 matrix."""
    column = pa.chunked_array(rows["embedding"]).combine_chunks()
    return column.flatten().to_numpy().astype(np.float64).reshape(-1, dimension)


def top_k_in_block(
    queries: pa.Table,
    block: pa.Table | pa.RecordBatch,
    dimension: int,
    k: int,
    part: int,
) -> pa.Table:
    """Return each query's top `k` vectors in a block by inner product, excluding self-matches.

    Ties are broken by smallest id. Scores are summed in component order, so a pair's score is
    deterministic across blocks and machines.
    """
    block = block.sort_by("vec_id")
    ids = block["vec_id"].to_numpy()
    vectors = to_embedding_matrix(block, dimension)
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = to_embedding_matrix(queries, dimension)
    vector_bytes = vectors.view(f"V{8 * dimension}").ravel()
    _, unique_idx, inverse_idx = np.unique(
        vector_bytes, return_index=True, return_inverse=True
    )

    pairs = [np.empty((2, 0), np.int64)]
    for start in range(0, len(query_vectors) if len(ids) else 0, _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        products = (query_vectors[batch] @ vectors[unique_idx].T)[:, inverse_idx]
        is_self_match = query_ids[batch, None] == ids
        products[is_self_match] = -np.inf
        query_idx, vector_idx = np.nonzero(
            _top_k_mask(products, min(k, len(ids))) & ~is_self_match
        )
        pairs.append(np.stack([start + query_idx, vector_idx]))
    query_idx, vector_idx = np.concatenate(pairs, axis=1)

    scores = np.zeros(len(query_idx))
    for query_component, vector_component in zip(query_vectors.T, vectors.T):
        scores += query_component[query_idx] * vector_component[vector_idx]
    offsets = lengths_to_offsets(np.bincount(query_idx, minlength=len(query_vectors)))
    return pa.table(
        {
            "query_id": query_ids,
            "part": np.full(len(query_vectors), part),
            "vec_ids": to_lists(ids[vector_idx], offsets),
            "scores": to_lists(scores, offsets),
        }
    )


def merge_top_k(partial_results: DataFrame, k: int) -> DataFrame:
    """Return each query's global top `k` as rows of `query_id`, `rank`, `vec_id` and `score`.

    Uses a two-level aggregation so that no task holds all partial results for a query.
    """
    hits = zip_with(
        "scores",
        "vec_ids",
        lambda score, vec_id: struct((-score).alias("loss"), vec_id.alias("vec_id")),
    )
    merged = partial_results.select(
        "query_id",
        floor(col("part") / _MERGE_FAN_IN).alias("group"),
        hits.alias("hits"),
    )
    distinct_hits = F.filter("hits", lambda hit, i: ~hit.eqNullSafe(get("hits", i - 1)))
    for group_keys in (["query_id", "group"], ["query_id"]):
        merged = (
            merged.groupBy(*group_keys)
            .agg(sort_array(flatten(collect_list("hits"))).alias("hits"))
            .withColumn("hits", F.slice(distinct_hits, 1, k))
        )
    return merged.select("query_id", posexplode("hits")).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        "col.vec_id",
        (-col("col.loss")).alias("score"),
    )


def exact_neighbours(
    vectors: DataFrame, queries: pa.Table, dimension: int, k: int
) -> DataFrame:
    """Find the exact nearest neighbours of a small query set with one full scan of `vectors`."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from top_k_in_block(queries, batch, dimension, k, 0).to_batches()

    partial_results = vectors.mapInArrow(search_partition, PARTIAL_TOP_K_SCHEMA)
    return merge_top_k(partial_results.withColumn("part", spark_partition_id()), k)


def _top_k_mask(values: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the `k` largest values in each row, breaking ties by lowest index."""
    kth = np.partition(values, -k, axis=1)[:, -k, None]
    above, tied = values > kth, values == kth
    return above | tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
