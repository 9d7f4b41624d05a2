from collections import defaultdict

import numpy as np
import pytest

from rosterlake.llm import queries, vector_index
from rosterlake.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from rosterlake.llm.vector_index import (
    IndexSettings,
    build_index,
    nearest_neighbours,
    search,
    tune_ratio,
)
from tests.llm.corpus import with_conflicting_columns


def table(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")


def random_unit_vectors(count, dimension):
    points = np.random.default_rng(1).standard_normal((count, dimension), np.float32)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def collect_ranked_results(result_df):
    results = defaultdict(list)
    for row in result_df.orderBy("query_id", "rank").collect():
        results[row.query_id].append((row.vec_id, row.score))
        assert row["rank"] == len(results[row.query_id])
    return results


def compute_recall(results, vectors, k):
    """Assert that scores and ordering are exact, then return recall@k against brute force."""
    vectors, hits = vectors.astype(float), 0
    for query_id, neighbours in results.items():
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        ranked_ids = [
            i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id
        ]
        retrieved = dict(neighbours)
        assert (
            neighbours == [(i, scores[i]) for i in ranked_ids if i in retrieved]
            and len(retrieved) == k
        )
        hits += len(retrieved.keys() & ranked_ids[:k])
    return hits / (k * len(results))


def test_clusters_are_balanced_and_graph_search_finds_nearest_centroid():
    points = random_unit_vectors(8000, 6)
    graph = CentroidGraph.over(fit_balanced_centroids(points, 200))
    nearest_centroids = (points @ graph.centroids.T).argmax(axis=1)
    assert np.bincount(nearest_centroids).max() < 2 * 8000 / 200
    matches = graph.search(points[:500], ratio=1.5, beam=8)
    assert (
        matches.centroid[matches.place == 0] == nearest_centroids[:500]
    ).mean() > 0.99
    assert len(matches.point) < 500 * 12


def test_only_boundary_points_are_replicated():
    graph = CentroidGraph.over(np.array([[1, 0], [0, 1], [-1, 0]], np.float32))
    assignments = graph.closure(np.array([[1, 0], [0.714, 0.7]], np.float32), 1.15, 3)
    assert list(zip(assignments.point, assignments.centroid)) == [
        (0, 0),
        (1, 0),
        (1, 1),
    ]


def test_recall_with_varying_norms_skew_and_split_posting_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_index, "SEGMENT_VECTORS", 150)
    monkeypatch.setattr(vector_index, "BLOCK_QUERIES", 60)
    vectors = (
        random_unit_vectors(3000, 8)
        * np.linspace(0.2, 3, 3000, dtype=np.float32)[:, None]
    )
    vectors[::3] = vectors[2001]
    vectors_df = table(spark, enumerate(vectors.tolist()))
    queries_df = vectors_df.where("vec_id % 10 = 0")
    index = build_index(vectors_df, IndexSettings(list_size=40, max_sample=1500))
    assert index.home_sizes.sum() == 3000 < index.list_sizes.sum()
    ratio, tuned_recall = tune_ratio(index, queries_df, 10)
    results = collect_ranked_results(search(index, queries_df, 10, ratio))
    assert len(results) == 300
    assert (
        compute_recall(results, vectors, 10) == pytest.approx(tuned_recall)
        and tuned_recall >= 0.9
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [9.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (None, [5.0, 5.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, rows + list(enumerate(invalid_vectors, 10)))
    )
    assert collect_ranked_results(nearest_neighbours(vectors_df, vectors_df, 20)) == {
        1: [(2, 2.0), (3, 2.0)],
        2: [(3, 3.0), (1, 2.0)],
        3: [(2, 3.0), (1, 2.0)],
    }
    assert nearest_neighbours(vectors_df, table(spark, []), 3).count() == 0
    assert nearest_neighbours(table(spark, []), vectors_df, 3).count() == 0
    assert (
        nearest_neighbours(table(spark, rows[:1]), table(spark, rows[:1]), 3).count()
        == 0
    )


def test_query_meets_recall_target(spark, large_sample_dir):
    rows = (
        queries.read_table(spark, large_sample_dir, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    results = collect_ranked_results(
        queries.embedding_neighbours(spark, large_sample_dir)
    )
    assert sorted(results) == list(range(0, len(rows), 20))
    assert compute_recall(results, np.array([row.embedding for row in rows]), 20) >= 0.9
