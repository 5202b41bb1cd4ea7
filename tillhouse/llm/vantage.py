"""A vantage-point tree for batched nearest-neighbour search over one shard of vectors.

See Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric
Spaces" (1993).
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 64

# Prevents rounding errors from pruning a branch that contains an exact tie.
DISTANCE_TOLERANCE = 1e-9

# Maximum number of elements in a batch of pairwise differences, so that it fits in the CPU cache.
MAX_DIFFERENCES_PER_BATCH = 1 << 17

NO_ID = np.iinfo(np.int64).max


def distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances from differences, so that equal points tie exactly."""
    squared_dists = np.empty((len(queries), len(points)))
    batch_size = max(1, MAX_DIFFERENCES_PER_BATCH // max(points.size, 1))
    for start in range(0, len(queries), batch_size):
        diffs = queries[start : start + batch_size, None, :] - points
        squared_dists[start : start + batch_size] = np.square(diffs, out=diffs).sum(
            axis=2
        )
    return np.sqrt(squared_dists)


class NearestNeighbours:
    """Tracks the ``k`` nearest points found so far per query, breaking ties by the smaller id."""

    def __init__(self, query_ids: np.ndarray, k: int, skip_own: bool):
        self._own = query_ids if skip_own else None
        self.ids = np.full((len(query_ids), k), NO_ID)
        self.distances = np.full((len(query_ids), k), np.inf)
        self.comparisons = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, dists: np.ndarray
    ) -> None:
        """Merge candidate ``ids`` at distances ``dists`` into the top k for ``query_indices``."""
        self.comparisons += dists.size
        if self._own is not None:
            dists = np.where(self._own[query_indices, None] == ids, np.inf, dists)
        can_improve = dists.min(axis=1) <= self.distances[query_indices, -1]
        query_indices = query_indices[can_improve]
        dists = dists[can_improve]
        all_ids = np.hstack(
            [self.ids[query_indices], np.broadcast_to(ids, dists.shape)]
        )
        all_distances = np.hstack([self.distances[query_indices], dists])
        top_k = np.lexsort((all_ids, all_distances))[:, : self.ids.shape[1]]
        self.ids[query_indices] = np.take_along_axis(all_ids, top_k, axis=1)
        self.distances[query_indices] = np.take_along_axis(all_distances, top_k, axis=1)


def _split_index(start: int, stop: int) -> int:
    return (start + 1 + stop) // 2


class VantageTree(NamedTuple):
    """A vantage-point tree stored in three parallel arrays.

    Each node is a range of rows whose first row is the vantage point. The first half of the
    remaining rows lies within its radius, and the second half outside. Splitting by rank keeps the
    tree balanced even if all points are equal.
    """

    ids: np.ndarray
    points: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> "VantageTree":
        """Build the tree. Each subtree's farthest point is its vantage point, as it splits best."""
        order = np.arange(len(ids))
        radii = np.zeros(len(ids))
        stack = [(0, len(ids))]
        while stack:
            start, stop = stack.pop()
            if stop - start <= LEAF_SIZE:
                continue
            order[[start, stop - 1]] = order[[stop - 1, start]]
            descendants = order[start + 1 : stop]
            split = _split_index(start, stop)
            vantage_dists = distances(points[order[start], None], points[descendants])[
                0
            ]
            by_distance = np.argsort(vantage_dists, kind="stable")
            order[start + 1 : stop] = descendants[by_distance]
            radii[start] = vantage_dists[by_distance[split - start - 1]]
            stack += [(start + 1, split), (split, stop)]
        return cls(ids[order], points[order], radii)

    def _descend(
        self,
        queries: np.ndarray,
        get_search_radius: Callable[[np.ndarray], np.ndarray | float],
        on_leaf: Callable[[np.ndarray, int, int], None],
        on_vantage: Callable[[np.ndarray, np.ndarray, np.ndarray], None] | None = None,
    ) -> None:
        """Traverse each query's near subtree, and the far subtree if within its search radius."""
        stack = [
            (np.arange(len(queries)), np.full(len(queries), -np.inf), 0, len(self.ids))
        ]
        while stack:
            query_indices, lower_bounds, start, stop = stack.pop()
            within_radius = lower_bounds <= get_search_radius(query_indices)
            query_indices = query_indices[within_radius]
            lower_bounds = lower_bounds[within_radius]
            if not len(query_indices):
                continue
            if stop - start <= LEAF_SIZE:
                on_leaf(query_indices, start, stop)
                continue
            dists = distances(queries[query_indices], self.points[start, None])
            if on_vantage:
                on_vantage(query_indices, self.ids[start, None], dists)
            vantage_dists = dists[:, 0]
            radius = self.radii[start]
            split = _split_index(start, stop)
            # The triangle inequality gives a lower bound on the distance to the far subtree.
            far_bounds = np.maximum(
                lower_bounds,
                np.abs(vantage_dists - radius)
                - DISTANCE_TOLERANCE * (vantage_dists + radius),
            )
            stack.append(
                (
                    query_indices,
                    np.where(vantage_dists < radius, far_bounds, lower_bounds),
                    split,
                    stop,
                )
            )
            stack.append(
                (
                    query_indices,
                    np.where(vantage_dists < radius, lower_bounds, far_bounds),
                    start + 1,
                    split,
                )
            )

    def search(
        self, queries: np.ndarray, neighbours: NearestNeighbours, relaxation: float
    ) -> None:
        """Update ``neighbours`` with all points in branches not pruned by the relaxed bound.

        A branch is pruned if ``relaxation`` times its distance lower bound exceeds the current
        k-th distance. Each query scans its own leaf first to get a tight initial bound.
        """
        initial_leaves = np.zeros(len(queries), np.int64)

        def scan_leaf(query_indices: np.ndarray, start: int, stop: int) -> None:
            dists = distances(queries[query_indices], self.points[start:stop])
            neighbours.offer(query_indices, self.ids[start:stop], dists)

        def scan_initial_leaf(query_indices: np.ndarray, start: int, stop: int) -> None:
            initial_leaves[query_indices] = start
            scan_leaf(query_indices, start, stop)

        self._descend(queries, lambda _: -np.inf, scan_initial_leaf)
        self._descend(
            queries,
            lambda query_indices: neighbours.distances[query_indices, -1] / relaxation,
            lambda query_indices, start, stop: scan_leaf(
                query_indices[initial_leaves[query_indices] != start], start, stop
            ),
            neighbours.offer,
        )
