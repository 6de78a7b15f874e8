"""A k-d tree over arrays of points, used for spatial partitioning in Spark and for neighbour search within a task."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

METRICS = ("euclidean", "manhattan", "chebyshev")
DISTANCE_DECIMALS = 9
TIE_MARGIN = 2 * 10.0**-DISTANCE_DECIMALS
LEAF_SIZE = 192


def length(metric: str, offsets: Iterator[np.ndarray]) -> np.ndarray:
    """Compute distances from one array of offsets per axis, overwriting those arrays in place.

    Accumulating one axis at a time preserves precision and cache locality.
    """
    total = None
    for offset in offsets:
        term = (
            np.square(offset, out=offset)
            if metric == "euclidean"
            else np.abs(offset, out=offset)
        )
        total = (
            term
            if total is None
            else (np.maximum if metric == "chebyshev" else np.add)(
                total, term, out=total
            )
        )
    return np.sqrt(total, out=total) if metric == "euclidean" else total


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a ``(label, indices)`` pair for each distinct label."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(order, starts[1:]))


def _find_median_split(points: np.ndarray) -> tuple[int, float] | None:
    """Return the highest-variance axis and its most balanced split value, or None if all points are identical."""
    variances = points.var(axis=0) * (np.ptp(points, axis=0) > 0)
    if not variances.any():
        return None
    axis = int(variances.argmax())
    values = np.sort(points[:, axis])
    split_indices = np.flatnonzero(values[1:] > values[:-1])
    return (
        axis,
        values[split_indices[np.abs(split_indices + 1 - len(values) / 2).argmin()]],
    )


@dataclass
class SpaceTree:
    """An array-backed k-d tree. Points <= ``cut`` on a node's ``axis`` go to child ``left``, others to ``left + 1``.

    ``low`` and ``high`` define each node's bounding box. ``leaf`` holds the leaf ID, or -1 for internal nodes.
    """

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    leaf: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: float) -> "SpaceTree":
        """Split on the highest-variance axis until each leaf has at most ``leaf_size`` points, or only duplicates."""
        inf_bounds = np.full(points.shape[1], np.inf)
        queue = deque([(points, -inf_bounds, inf_bounds)])
        nodes, leaf_ids = [], count()
        while queue:
            node_points, low, high = queue.popleft()
            split = (
                _find_median_split(node_points)
                if len(node_points) > leaf_size
                else None
            )
            if split is None:
                nodes.append((0, np.inf, len(nodes), next(leaf_ids), low, high))
                continue
            axis, threshold = split
            nodes.append((axis, threshold, len(nodes) + len(queue) + 1, -1, low, high))
            is_left = node_points[:, axis] <= threshold
            axis_mask = np.arange(len(low)) == axis
            queue.append(
                (node_points[is_left], low, np.where(axis_mask, threshold, high))
            )
            queue.append(
                (node_points[~is_left], np.where(axis_mask, threshold, low), high)
            )
        return cls(*map(np.array, zip(*nodes)))

    @property
    def n_leaves(self) -> int:
        return int(self.leaf.max()) + 1

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf ID for each point."""
        nodes = np.zeros(len(points), np.intp)
        rows = np.arange(len(points))
        while (self.leaf[nodes] < 0).any():
            nodes = self.left[nodes] + (
                points[rows, self.axis[nodes]] > self.cut[nodes]
            )
        return self.leaf[nodes]

    def within(
        self, points: np.ndarray, radii: np.ndarray, metric: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point indices and leaf IDs for all pairs where the leaf's box is within the point's radius."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.intp)
        matches = []
        while True:
            is_leaf = self.leaf[nodes] >= 0
            matches.append((rows[is_leaf], self.leaf[nodes[is_leaf]]))
            rows, nodes = rows[~is_leaf], nodes[~is_leaf]
            if not len(rows):
                return tuple(map(np.concatenate, zip(*matches)))
            # Always visit the near child; visit the far child only if its bounding box is within the radius.
            offsets = points[rows, self.axis[nodes]] - self.cut[nodes]
            crosses_split = np.abs(offsets) <= radii[rows]
            far_rows = rows[crosses_split]
            far_nodes = (self.left[nodes] + (offsets <= 0))[crosses_split]
            box_offsets = points[far_rows] - np.clip(
                points[far_rows], self.low[far_nodes], self.high[far_nodes]
            )
            in_radius = length(metric, iter(box_offsets.T)) <= radii[far_rows]
            rows = np.concatenate([rows, far_rows[in_radius]])
            nodes = np.concatenate(
                [self.left[nodes] + (offsets > 0), far_nodes[in_radius]]
            )


class LocalSearch:
    """Nearest-neighbour search over the points in a single Spark task."""

    def __init__(self, points: np.ndarray, metric: str, k: int = 1):
        self._tree = SpaceTree.build(points, max(LEAF_SIZE, 6 * k))
        self._metric = metric
        self._leaves = {
            leaf: (rows, points[rows].T.copy())
            for leaf, rows in group_indices_by_label(self._tree.locate(points))
        }

    def _distances(self, queries: np.ndarray, leaf: int) -> np.ndarray:
        return length(
            self._metric,
            (
                query_coords[:, None] - leaf_coords
                for query_coords, leaf_coords in zip(queries.T, self._leaves[leaf][1])
            ),
        )

    def kth_distance_bound(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return an upper bound on each query's k-th nearest-neighbour distance, using only its own leaf."""
        radii = np.full(len(queries), np.inf)
        for leaf, rows in group_indices_by_label(self._tree.locate(queries)):
            if len(self._leaves[leaf][0]) >= k:
                radii[rows] = (
                    np.partition(self._distances(queries[rows], leaf), k - 1)[:, k - 1]
                    + TIE_MARGIN
                )
        return radii

    def leaf_tables(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield query indices, point indices and distances (infinite beyond the radius) for each leaf in range."""
        query_indices, leaves = self._tree.within(queries, radii, self._metric)
        for leaf, pair_indices in group_indices_by_label(leaves):
            rows = query_indices[pair_indices]
            distances = self._distances(queries[rows], leaf)
            yield rows, self._leaves[leaf][0], np.where(
                distances <= radii[rows, None], distances, np.inf
            )

    def within(
        self, queries: np.ndarray, radii: np.ndarray, k: int, radius_factor: float = 1.0
    ) -> tuple:
        """Return query indices, point indices and distances for the pairs within each query's radius.

        When a leaf has more than ``2 * k`` matches, the radius shrinks to the k-th nearest distance in that leaf.
        A ``radius_factor`` below 1 prunes leaves that only intersect the outer part of the search radius.
        """
        radii, matches = radii.copy(), []
        query_indices, leaves = self._tree.within(
            queries, radii * radius_factor, self._metric
        )
        for leaf, pair_indices in group_indices_by_label(leaves):
            rows = query_indices[pair_indices]
            distances = self._distances(queries[rows], leaf)
            in_radius = distances <= radii[rows, None]
            over_limit = np.flatnonzero(in_radius.sum(axis=1) > 2 * k)
            if len(over_limit):
                radii[rows[over_limit]] = (
                    np.partition(distances[over_limit], k - 1)[:, k - 1] + TIE_MARGIN
                )
                in_radius = distances <= radii[rows, None]
            row_idx, point_idx = np.nonzero(in_radius)
            matches.append(
                (
                    rows[row_idx],
                    self._leaves[leaf][0][point_idx],
                    distances[row_idx, point_idx],
                )
            )
        return tuple(map(np.concatenate, zip(*matches)))
