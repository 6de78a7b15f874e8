"""Level-wise tree growth, independent of the split search algorithm.

Best-first growth would need one split search per leaf. Instead, each level searches every node that could still be
among the best, and the best-first order is recovered afterwards. This gives the same tree with one search per level.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fitloom.functions.randomness import splitmix64
from fitloom.models.trees.criteria import Criterion
from fitloom.models.trees.tree import (
    TIE_TOLERANCE,
    UNLIMITED,
    RoutingTable,
    Shape,
    Tree,
    left_child_indices,
)

MAX_REQUEST_BYTES = 32 * 2**20
COMPACTION_INTERVAL_LEVELS = 3
# With at least this many rows, partitioning a node on its own is faster than routing the rows of all nodes together.
MIN_PARTED_ROWS = 1024
ON_THE_WAY, OFF_THE_WAY = -1, -2


class Amounts(NamedTuple):
    """Per-row contributions to a criterion's sums. Each array in ``values`` feeds one sum, or one sum per label."""

    values: Sequence[np.ndarray]
    labels: np.ndarray | None = None

    def take(self, rows: np.ndarray) -> "Amounts":
        return Amounts(
            [values[rows] for values in self.values],
            None if self.labels is None else self.labels[rows],
        )

    def sums_by(self, groups: np.ndarray, n_groups: int, n_sums: int) -> np.ndarray:
        """Aggregate into shape ``(n_sums, n_groups)``. ``groups`` holds one ID per row, or a stack of such arrays."""
        bins = (
            groups if self.labels is None else groups + self.labels * n_groups
        ).ravel()
        weights = (
            array if array.size == bins.size else np.concatenate([array] * len(groups))
            for array in self.values
        )
        sums = [
            np.bincount(bins, array, n_sums // len(self.values) * n_groups)
            for array in weights
        ]
        return (
            (np.concatenate(sums) if sums[1:] else sums[0])
            .reshape(n_sums, n_groups)
            .astype(float, copy=False)
        )


@dataclass(frozen=True)
class Rules:
    """Tree growth parameters. The tree is grown large enough to be pruned to any of ``shapes``.

    Each split considers ``max_features`` random features, drawing further batches of that size until one yields a
    valid split. ``n_sums`` is the number of sums the criterion uses. If ``needs_gain`` is false, an impure node is
    split even at zero gain, since a later split may still reduce impurity.
    """

    criterion: Criterion
    n_sums: int
    n_features: int
    shapes: tuple[Shape, ...]
    min_leaf: float = 1
    min_split: float = 2
    max_features: int | None = None
    needs_gain: bool = True

    @property
    def n_candidates(self) -> int:
        return min(self.max_features or self.n_features, self.n_features)

    @property
    def max_leaves(self) -> int:
        return max(shape.max_leaves for shape in self.shapes)

    def gains(self, below: np.ndarray, above: np.ndarray) -> np.ndarray:
        """Compute split gains from the left and right sums, or ``-inf`` where a child is smaller than ``min_leaf``."""
        sizes = self.criterion.size(below), self.criterion.size(above)
        return np.where(
            np.minimum(*sizes) < self.min_leaf,
            -np.inf,
            self.criterion.gain(below, above, *sizes),
        )


def tie_threshold(best_gain: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """Return the smallest gain that counts as a tie with ``best_gain``."""
    return best_gain * (1 - TIE_TOLERANCE * np.sign(best_gain)) - noise


def segmented_argmax(
    gains: np.ndarray, lengths: np.ndarray, noise: np.ndarray
) -> np.ndarray:
    """Return the index of the first gain tied for the maximum in each contiguous, non-empty segment."""
    starts = np.cumsum(lengths) - lengths
    ties = np.flatnonzero(
        gains
        >= tie_threshold(np.maximum.reduceat(gains, starts), noise).repeat(lengths)
    )
    return ties[ties.searchsorted(starts)]


def left_right_sums(
    sums: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive prefix sums and exclusive suffix sums within each contiguous, non-empty segment."""
    starts = np.cumsum(lengths) - lengths
    totals = np.add.reduceat(sums, starts, axis=1)
    below = sums.copy()
    below[:, starts[1:]] -= totals[:, :-1]
    np.cumsum(below, axis=1, out=below)
    # Rounding error carried over from a large segment would dominate a small one.
    rounding_error = below[:, starts] - sums[:, starts]
    if rounding_error.any():
        below -= rounding_error.repeat(lengths, axis=1)
    above = totals.repeat(lengths, axis=1)
    above -= below
    return below, above


class Frontier(NamedTuple):
    """Routes rows to a set of target leaves.

    ``places`` holds a non-negative label for each target leaf, and marks whether other nodes are on a path to one.
    """

    routes: RoutingTable
    places: np.ndarray

    @classmethod
    def of(
        cls, routes: RoutingTable, leaves: np.ndarray, labels: np.ndarray
    ) -> "Frontier":
        node_labels = np.full(len(routes.left), OFF_THE_WAY)
        parents = routes.parents
        nodes = leaves
        while len(nodes):
            node_labels[nodes] = ON_THE_WAY
            nodes = parents[nodes]
            nodes = nodes[node_labels[nodes] == OFF_THE_WAY]
        node_labels[leaves] = labels
        return cls(
            RoutingTable(routes.feature, routes.threshold, routes.left), node_labels
        )

    def reach(self, x: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows that reach a target leaf and their leaf labels, preserving row order within each leaf.

        Rows are dropped once they can no longer reach a target leaf. This is fastest when ``x`` is column-major.
        """
        rows, nodes = self._parted(x, rows)
        labels = self.places[nodes]
        if not len(active := np.flatnonzero(labels < 0)):
            return rows, labels
        nodes = nodes[active]
        while len(active):
            nodes = self.routes.descend(
                x, rows[active], nodes, COMPACTION_INTERVAL_LEVELS
            )
            labels[active] = active_labels = self.places[nodes]
            still_active = np.flatnonzero(active_labels == ON_THE_WAY)
            active = active[still_active]
            nodes = nodes[still_active]
        matched = np.flatnonzero(labels >= 0)
        return rows[matched], labels[matched]

    def _parted(self, x: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Partition rows toward the target leaves while nodes are large enough. Return the rows and their nodes."""
        routes = self.routes
        stack = [(0, rows)]
        rows_by_node = {}
        while stack:
            node, rows = stack.pop()
            if self.places[node] != ON_THE_WAY or len(rows) < MIN_PARTED_ROWS:
                rows_by_node[node] = rows
            elif self._forks(node):
                goes_right = (
                    _cells(x, routes.feature[node], rows) > routes.threshold[node]
                )
                stack += enumerate(
                    map(rows.compress, (~goes_right, goes_right)), routes.left[node]
                )
            else:
                stack.append(self._to_next_fork(x, node, rows))
        return np.concatenate(list(rows_by_node.values())), np.repeat(
            list(rows_by_node), list(map(len, rows_by_node.values()))
        )

    def _forks(self, node: int) -> bool:
        left = self.routes.left[node]
        return OFF_THE_WAY not in (self.places[left], self.places[left + 1])

    def _to_next_fork(
        self, x: np.ndarray, node: int, rows: np.ndarray
    ) -> tuple[int, np.ndarray]:
        """Return the next node where the path forks or ends and the rows that reach it, reading each feature once."""
        routes = self.routes
        bounds = defaultdict(lambda: ([], []))
        while self.places[node] == ON_THE_WAY and not self._forks(node):
            child_offset = int(self.places[routes.left[node]] == OFF_THE_WAY)
            bounds[routes.feature[node]][child_offset].append(routes.threshold[node])
            node = routes.left[node] + child_offset
        for feature, (upper, lower) in bounds.items():
            values = _cells(x, feature, rows)
            in_bounds = values > max(lower) if lower else np.ones(len(rows), bool)
            rows = rows.compress(
                in_bounds & (values <= min(upper)) if upper else in_bounds
            )
        return node, rows


def _cells(x: np.ndarray, feature: int, rows: np.ndarray) -> np.ndarray:
    """Return one feature's values for ``rows``. ``take`` is faster, but would copy a non-contiguous column."""
    return x[:, feature].take(rows) if x.flags.f_contiguous else x[:, feature][rows]


def derive_root_seed(seed: int) -> np.uint64:
    return splitmix64(np.array([seed % 2**64], np.uint64))[0]


def _permute_features(node_seeds: np.ndarray, n_features: int) -> np.ndarray:
    """Return a random feature permutation per node. Feature indices are packed into the low bits of the sort keys."""
    features = np.arange(n_features, dtype=np.uint64)
    index_mask = np.uint64(2 ** n_features.bit_length() - 1)
    sort_keys = node_seeds[:, None] * (splitmix64(features) | np.uint64(1))
    sort_keys &= ~index_mask
    sort_keys |= features
    sort_keys.sort(axis=1)
    return (sort_keys & index_mask).view(np.int64)


class TreeBuilder:
    """Builds a tree, or a subtree rooted at ``depth``, level by level. Node indices are relative to the current level.

    ``luck`` holds the per-node seeds for feature sampling. Each depends only on the root seed and the node's path.
    Leaves use the sentinel ``leaf_threshold``, which no value exceeds.
    """

    def __init__(
        self,
        rules: Rules,
        root_seed: np.uint64 = np.uint64(0),
        depth: int = 0,
        leaf_threshold: np.generic = np.inf,
    ):
        self.rules = rules
        self.depth = depth
        self._never = leaf_threshold
        self._levels = []
        self._open(np.array([root_seed], np.uint64))

    def _open(self, node_seeds: np.ndarray) -> None:
        self.luck, self.n_nodes = node_seeds, len(node_seeds)
        self.feature = np.zeros(self.n_nodes, np.int32)
        self.threshold = np.full(self.n_nodes, self._never)
        self.gain = np.full(self.n_nodes, -np.inf)
        self.is_split = np.zeros(self.n_nodes, bool)

    def worth_searching(self, sizes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are large enough to split and could be split within some shape's limits."""
        rules = self.rules
        below_max_depth = any(self.depth < shape.max_depth for shape in rules.shapes)
        is_splittable = (
            sizes >= max(rules.min_split, 2 * rules.min_leaf)
        ) & below_max_depth
        if self._levels and rules.max_leaves < UNLIMITED and is_splittable.any():
            partial_tree = self._so_far()
            eligible_parents = partial_tree.best_splits(
                Shape(UNLIMITED, rules.max_leaves - 1)
            )
            is_splittable &= np.isin(
                partial_tree.parents[-self.n_nodes :], eligible_parents
            )
        return is_splittable

    def turns(
        self, search_mask: np.ndarray, find_varying: Callable | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(nodes, candidate features)`` rounds, retrying with new features for nodes with no valid ``offer``.

        If given, ``find_varying(nodes)`` flags each node's non-constant features, to skip rounds that cannot succeed.
        """
        nodes = np.flatnonzero(search_mask)
        n_features = self.rules.n_features
        n_candidates = self.rules.n_candidates
        if not len(nodes):
            return
        if n_candidates == n_features:
            yield nodes, np.tile(np.arange(n_features), (len(nodes), 1))
            return
        feature_order = _permute_features(self.luck[nodes], n_features)
        yield nodes, feature_order[:, :n_candidates]

        needs_retry = self.gain[nodes] == -np.inf
        indices = np.minimum(
            np.arange(n_candidates, n_features, n_candidates)[:, None]
            + np.arange(n_candidates),
            n_features - 1,
        )
        nodes = nodes[needs_retry]
        retry_features = feature_order[needs_retry][:, indices]
        is_untried = np.ones(retry_features.shape[:2], bool)
        if find_varying and len(nodes):
            is_untried = find_varying(nodes)[
                np.arange(len(nodes))[:, None, None], retry_features
            ].any(axis=2)
        while len(
            pending := np.flatnonzero(
                is_untried.any(axis=1) & (self.gain[nodes] == -np.inf)
            )
        ):
            next_round = is_untried[pending].argmax(axis=1)
            is_untried[pending, next_round] = False
            yield nodes[pending], retry_features[pending, next_round]

    def offer(
        self, nodes: np.ndarray, gain: np.ndarray, feature, threshold, noise: np.ndarray
    ) -> None:
        """Record the best split found for each of ``nodes``. Gains up to ``noise`` may be rounding error."""
        self.gain[nodes] = gain
        accepted = gain > (noise if self.rules.needs_gain else -np.inf)
        self.is_split[nodes[accepted]] = True
        self.feature[nodes[accepted]], self.threshold[nodes[accepted]] = (
            feature[accepted],
            threshold[accepted],
        )

    def close_level(self, values: np.ndarray) -> None:
        """Finalize the current level with the given node values and start the next level."""
        gain = np.where(self.is_split, np.maximum(self.gain, 0), 0)
        self._levels.append((self.feature, self.threshold, self.is_split, values, gain))
        self.depth += 1
        self._open(
            splitmix64(
                self.luck[self.is_split, None] + np.array([1, 0], np.uint64)
            ).ravel()
        )

    def _so_far(self) -> Tree:
        """Build a tree from the finalized levels, with the current level's nodes as leaves."""
        n_nodes = self.n_nodes
        n_outputs = self._levels[0][3].shape[1] if self._levels else 0
        routes = (
            np.zeros(n_nodes, np.int32),
            np.full(n_nodes, self._never),
            np.zeros(n_nodes, bool),
        )
        levels = [
            *self._levels,
            (*routes, np.zeros((n_nodes, n_outputs)), np.zeros(n_nodes)),
        ]
        feature, threshold, is_split, value, gain = map(np.concatenate, zip(*levels))
        return Tree(
            feature,
            threshold,
            left_child_indices(is_split),
            value,
            gain,
            len(self._levels) - (n_nodes == 0),
        )

    def frontier(self, nodes: np.ndarray) -> Frontier:
        """Return the routing information a task needs to find the rows of ``nodes``."""
        partial_tree = self._so_far()
        return Frontier.of(
            partial_tree,
            len(partial_tree.left) - self.n_nodes + nodes,
            np.arange(len(nodes)),
        )

    def tree(self) -> Tree:
        """Return the finished tree, pruned to the target shape if there is only one."""
        tree, (shape, *other_shapes) = self._so_far(), self.rules.shapes
        return (
            tree
            if other_shapes or tree.is_leaf.sum() <= shape.max_leaves
            else tree.cut_back(shape)
        )


def children_sums(
    builder: TreeBuilder, totals: np.ndarray, below: np.ndarray
) -> np.ndarray:
    """Compute the next level's node sums from the current level's totals and the left-side sums of its splits."""
    return np.stack([below, totals - below], axis=-1)[:, builder.is_split].reshape(
        len(totals), -1
    )
