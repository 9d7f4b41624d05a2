"""Balanced clustering of unit vectors and an in-memory graph for nearest-centroid search.

All distances in this module are squared Euclidean distances.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from rosterlake.llm.arrays import sorted_distinct

_DEGREE = 16
_ENTRY_POINTS = 16
_SPLIT_ITERATIONS = 8
_PAIR_BATCH_SIZE = 1 << 13


class CentroidMatches(NamedTuple):
    """(`point`, `centroid`) pairs sorted by point and distance. `place` is the zero-based rank."""

    point: np.ndarray
    centroid: np.ndarray
    distance: np.ndarray
    place: np.ndarray

    def where(self, mask: np.ndarray) -> CentroidMatches:
        return CentroidMatches(*(column[mask] for column in self))

    def within(self, ratio: float) -> np.ndarray:
        """Return a mask of matches within `ratio` times their point's nearest-centroid distance."""
        min_distance = self.distance[np.arange(len(self.place)) - self.place]
        return self.distance <= ratio * np.maximum(min_distance, 1e-6)


def fit_balanced_centroids(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit unit centroids for equal-sized clusters using recursive balanced 2-means.

    Duplicate centroids are removed, so fewer than `n_centroids` may be returned.
    """
    rng = np.random.default_rng(0)

    def bisect_cluster(members: np.ndarray, n_clusters: int) -> list[np.ndarray]:
        if n_clusters == 1:
            return [members.mean(axis=0)]
        n_left = n_clusters // 2
        split = len(members) * n_left // n_clusters
        axis = rng.standard_normal(members.shape[1], np.float32)
        for _ in range(_SPLIT_ITERATIONS):
            members = members[np.argpartition(members @ axis, split)]
            axis = members[split:].mean(axis=0) - members[:split].mean(axis=0)
        return bisect_cluster(members[:split], n_left) + bisect_cluster(
            members[split:], n_clusters - n_left
        )

    means = np.array(bisect_cluster(points, min(n_centroids, len(points))))
    means /= np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-12)
    return means[np.sort(np.unique(means.round(4), axis=0, return_index=True)[1])]


@dataclass(frozen=True)
class CentroidGraph:
    """A k-nearest-neighbour graph of unit centroids, with ring edges to keep it connected."""

    centroids: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> CentroidGraph:
        n_centroids = len(centroids)
        degree = min(_DEGREE + 1, n_centroids)
        nearest = [
            np.argpartition(-block @ centroids.T, degree - 1, axis=1)[:, :degree].copy()
            for block in np.array_split(centroids, n_centroids // 256 + 1)
        ]
        successors = (np.arange(n_centroids) + 1) % n_centroids
        return cls(centroids, np.column_stack([np.concatenate(nearest), successors]))

    @property
    def batch_size(self) -> int:
        """The number of query points per search batch."""
        return max(1, (1 << 18) // len(self.centroids))

    def search(self, points: np.ndarray, ratio: float, beam: int) -> CentroidMatches:
        """Find each point's approximate `beam` nearest centroids, plus any within distance `ratio`.

        Runs a beam search from fixed entry points, visiting the neighbours of qualifying centroids
        until no new centroid qualifies.
        """
        n_centroids = len(self.centroids)
        entry_points = np.arange(0, n_centroids, -(-n_centroids // _ENTRY_POINTS))
        visited = np.zeros(len(points) * n_centroids, bool)
        pending = (np.arange(len(points))[:, None] * n_centroids + entry_points).ravel()
        best = CentroidMatches(*np.empty((4, 0), np.int64))
        while len(pending):
            visited[pending] = True
            new_point_ids, new_centroid_ids = np.divmod(pending, n_centroids)
            point_ids = np.concatenate([best.point, new_point_ids])
            centroid_ids = np.concatenate([best.centroid, new_centroid_ids])
            new_distances = self._distances(points, new_point_ids, new_centroid_ids)
            distances = np.concatenate([best.distance, new_distances])
            # Distances never exceed 4, so this key sorts by point and then by distance.
            order = np.argsort(point_ids * 8.0 + distances)
            ranks = np.arange(len(order)) - np.searchsorted(
                point_ids[order], point_ids[order]
            )
            is_new = order >= len(best.point)
            ranked = CentroidMatches(
                point_ids[order], centroid_ids[order], distances[order], ranks
            )
            qualifies = (ranks < beam) | ranked.within(ratio)
            best = ranked.where(qualifies)
            frontier = ranked.where(qualifies & is_new)
            candidates = (
                frontier.point[:, None] * n_centroids
                + self.neighbours[frontier.centroid]
            ).ravel()
            pending = sorted_distinct(candidates[~visited[candidates]])
        return best

    def closure(
        self, points: np.ndarray, ratio: float, max_replicas: int
    ) -> CentroidMatches:
        """Assign each point to its nearest cluster and replicate it to others within `ratio`.

        A centroid is pruned if it is closer to an already selected centroid than to the point,
        since queries that reach it will also reach the selected one.
        """
        matches = self.search(points, 1.0, 2 * max_replicas)
        matches = matches.where(matches.within(ratio) & (matches.place < max_replicas))
        is_selected = np.ones(len(matches.point), bool)
        for rank in range(1, max_replicas):
            indices = np.flatnonzero(matches.place == rank)
            for offset in range(1, rank + 1):
                centroid_distances = self._distances(
                    self.centroids,
                    matches.centroid[indices - offset],
                    matches.centroid[indices],
                )
                is_selected[indices] &= ~(
                    is_selected[indices - offset]
                    & (centroid_distances < matches.distance[indices])
                )
        return matches.where(is_selected)

    def _distances(
        self, points: np.ndarray, point_ids: np.ndarray, centroid_ids: np.ndarray
    ) -> np.ndarray:
        cosine = np.empty(len(point_ids))
        for start in range(0, len(point_ids), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            cosine[batch] = np.einsum(
                "ij,ij->i",
                points[point_ids[batch]],
                self.centroids[centroid_ids[batch]],
            )
        return np.maximum(2 - 2 * cosine, 0)
