"""Array-based decision tree representation and feature binning."""

import heapq
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx, posexplode

from fitloom.errors import InputError
from fitloom.functions.arrays import pack_arrays, unpack_arrays, assemble_vector
from fitloom.functions.expressions import array_literal
from fitloom.models.base import TrainingSet

MAX_BINS = 255
# Key under which blocks store the bin codes of their feature values.
CODES = "codes"
LEVELS_PER_BATCH = 6
UNLIMITED = 2**31 - 1
# Gains within this relative tolerance are treated as equal, so that rounding errors do not break ties.
TIE_TOLERANCE = 1e-9


class Shape(NamedTuple):
    max_depth: int
    max_leaves: int

    @classmethod
    def of(cls, max_depth: int | None, max_leaves: int | None) -> "Shape":
        return cls(max_depth or UNLIMITED, max_leaves or UNLIMITED)


def left_child_indices(is_split: np.ndarray) -> np.ndarray:
    """Compute ``RoutingTable.left`` for nodes stored in level order."""
    return np.where(
        is_split, 2 * np.cumsum(is_split) - 1, np.arange(len(is_split))
    ).astype(np.int32)


@dataclass
class RoutingTable:
    """Routes rows with ``x[feature] <= threshold`` to node ``left`` and all other rows to ``left + 1``.

    A leaf points to itself.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray

    @property
    def is_leaf(self) -> np.ndarray:
        return self.left == np.arange(len(self.left))

    @property
    def parents(self) -> np.ndarray:
        """The parent index of each node. The root is its own parent."""
        splits = np.flatnonzero(~self.is_leaf)
        parents = np.zeros(len(self.left), np.intp)
        parents[self.left[splits]] = parents[self.left[splits] + 1] = splits
        return parents

    def descend(
        self, x: np.ndarray, rows: np.ndarray, nodes: np.ndarray, n_levels: int
    ) -> np.ndarray:
        """Route all ``rows`` down ``n_levels`` from their current ``nodes``. ``x`` may be row- or column-major."""
        feature = self.feature.astype(np.intp)
        if x.flags.f_contiguous:
            cells = x.T.ravel()
            row_starts = rows
            feature = feature * len(x)
        else:
            cells, row_starts = x.ravel(), rows * x.shape[1]
        left = self.left.astype(np.intp)
        for _ in range(n_levels):
            flat_indices = feature[nodes]
            flat_indices += row_starts
            goes_right = cells[flat_indices] > self.threshold[nodes]
            nodes = left[nodes]
            nodes += goes_right
        return nodes


@dataclass
class Tree(RoutingTable):
    """A decision tree. ``value`` has one row per node, and ``gain`` holds the impurity decrease of each split."""

    value: np.ndarray
    gain: np.ndarray
    depth: int

    @property
    def n_bytes(self) -> int:
        return sum(
            array.nbytes
            for array in (
                self.feature,
                self.threshold,
                self.left,
                self.value,
                self.gain,
            )
        )

    def leaves(self, x: np.ndarray) -> np.ndarray:
        rows = np.arange(len(x))
        nodes = self.descend(
            x, rows, np.zeros(len(x), np.intp), min(self.depth, LEVELS_PER_BATCH)
        )
        for _ in range(LEVELS_PER_BATCH, self.depth, LEVELS_PER_BATCH):
            rows = rows[self.left[nodes[rows]] != nodes[rows]]
            nodes[rows] = self.descend(x, rows, nodes[rows], LEVELS_PER_BATCH)
        return nodes

    def values(self, x: np.ndarray) -> np.ndarray:
        return self.value.take(self.leaves(x), axis=0)

    def paths(self) -> list[str]:
        """Return the path from the root to each node as a string of ``L`` and ``R`` steps."""
        paths = [""] * len(self.left)
        for node in np.flatnonzero(~self.is_leaf).tolist():
            paths[self.left[node] : self.left[node] + 2] = (
                paths[node] + "L",
                paths[node] + "R",
            )
        return paths

    def best_splits(self, limits: Shape) -> np.ndarray:
        """Return the splits made by best-first growth within ``limits``, in order. Ties are broken by path order."""
        gains = self.gain.tolist()
        left = self.left.tolist()
        queue = [(-gains[0], "", 0)] if left[0] else []
        splits = []
        while queue and len(splits) < limits.max_leaves - 1:
            tied = [heapq.heappop(queue)]
            while queue and queue[0][0] <= tied[0][0] * (1 - TIE_TOLERANCE):
                tied.append(heapq.heappop(queue))
            (_, path, node), *others = sorted(tied, key=lambda entry: entry[1])
            splits.append(node)
            children = (
                zip((left[node], left[node] + 1), "LR")
                if len(path) + 1 < limits.max_depth
                else ()
            )
            for entry in (
                *others,
                *((-gains[n], path + side, n) for n, side in children if left[n] != n),
            ):
                heapq.heappush(queue, entry)
        return np.array(splits, np.intp)

    def stops(self, splits: np.ndarray) -> np.ndarray:
        """Map each node to itself, or to its nearest remaining ancestor, when the tree is pruned to ``splits``."""
        parents = self.parents
        ancestors = np.where(np.isin(parents, splits), np.arange(len(parents)), parents)
        for _ in range(self.depth.bit_length()):
            ancestors = ancestors[ancestors]
        return ancestors

    def cut_back(self, limits: Shape) -> "Tree":
        """Return the tree pruned to its ``best_splits``."""
        splits = self.best_splits(limits)
        nodes = np.sort(np.concatenate([[0], self.left[splits], self.left[splits] + 1]))
        is_split = np.isin(nodes, splits)
        return Tree(
            feature=self.feature[nodes] * is_split,
            threshold=np.where(is_split, self.threshold[nodes], self.threshold[-1]),
            left=np.where(
                is_split, nodes.searchsorted(self.left[nodes]), np.arange(len(nodes))
            ).astype(np.int32),
            value=self.value[nodes],
            gain=self.gain[nodes] * is_split,
            depth=min(self.depth, len(splits)),
        )

    def to_bytes(self, whole: bool = False) -> bytes:
        """Serialize a tree stored in level order. Gains and internal node values are zeroed unless ``whole`` is set."""
        is_leaf = self.is_leaf
        internal_stats = (
            (self.value[~is_leaf], self.gain[~is_leaf]) if whole else (0.0, 0.0)
        )
        split_arrays = self.feature[~is_leaf], self.threshold[~is_leaf], *internal_stats
        return pack_arrays(is_leaf, self.depth, self.value[is_leaf], *split_arrays)

    @classmethod
    def from_bytes(cls, content: bytes) -> "Tree":
        is_leaf, depth, values, *split_arrays = unpack_arrays(content)
        n_nodes = len(is_leaf)
        splits = np.flatnonzero(~is_leaf)
        routes = (
            np.zeros(n_nodes, np.int32),
            np.full(n_nodes, np.inf),
            left_child_indices(~is_leaf),
        )
        tree = cls(
            *routes, np.zeros((n_nodes, values.shape[1])), np.zeros(n_nodes), depth
        )
        (
            tree.feature[splits],
            tree.threshold[splits],
            tree.value[splits],
            tree.gain[splits],
        ) = split_arrays
        tree.value[is_leaf] = values
        return tree

    def grafted(self, subtrees: Mapping[int, "Tree"]) -> "Tree":
        """Return a tree with the given leaves replaced by ``subtrees``. The resulting ``depth`` is an upper bound."""
        parts = {
            name: [getattr(self, name).copy()]
            for name in ("feature", "threshold", "left", "value", "gain")
        }
        n_nodes = len(self.left)
        for leaf, subtree in sorted(subtrees.items()):
            reindexed = replace(
                subtree,
                left=np.where(subtree.left == 0, leaf, subtree.left + n_nodes - 1),
            )
            for name, arrays in parts.items():
                arrays[0][leaf] = getattr(reindexed, name)[0]
                arrays.append(getattr(reindexed, name)[1:])
            n_nodes += len(subtree.left) - 1
        depth = self.depth + max(
            (subtree.depth for subtree in subtrees.values()), default=0
        )
        return Tree(*map(np.concatenate, parts.values()), depth)


@dataclass
class Bins:
    """Upper bin edges for each feature, in ascending order. The last bin has no upper edge."""

    edges: list[np.ndarray]

    @classmethod
    def learn(
        cls, data: TrainingSet, n_bins: int, columns: Sequence[str] | None = None
    ) -> "Bins":
        """Fit roughly equal-frequency bins for the features, or for ``columns``, from a quantile sketch of all rows."""
        if not 2 <= n_bins <= MAX_BINS:
            raise InputError(f"The number of bins must be from 2 to {MAX_BINS}")
        data.require_plain_features()
        cells = data.rows.select(
            posexplode(assemble_vector(data.rows, columns or data.features)).alias(
                "slot", "x"
            )
        )
        probabilities = array_literal(np.arange(1, n_bins) / n_bins)
        sketch = percentile_approx("x", probabilities, 4 * n_bins)
        edges = []
        for _, low, high, quantiles in sorted(
            cells.groupBy("slot").agg(F.min("x"), F.max("x"), sketch).collect()
        ):
            # An edge at the maximum separates nothing, so move it just below to give the maximum its own bin.
            feature_edges = (
                np.minimum(quantiles, np.nextafter(high, -np.inf))
                if low < high
                else quantiles
            )
            edges.append(np.unique(feature_edges))
        return cls(edges)

    def codes(self, x: np.ndarray) -> np.ndarray:
        """Return the bin code of each value as a single byte."""
        return np.column_stack(
            [
                edges.searchsorted(column).astype(np.uint8)
                for edges, column in zip(self.edges, x.T)
            ]
        )

    def restore(self, tree: Tree) -> Tree:
        """Convert a tree's thresholds from bin codes to raw feature values."""
        edge_lookup = np.full((len(self.edges), MAX_BINS + 1), np.inf)
        for row, edges in zip(edge_lookup, self.edges):
            row[: len(edges)] = edges
        return replace(tree, threshold=edge_lookup[tree.feature, tree.threshold])
