"""Grow the subtrees of small nodes within a single task, evaluating every threshold.

Each task rank-encodes its rows once for all its trees. A tree then stores only a node index per row, and all nodes in
a level are searched together using a sparse histogram with one bin per distinct value in each node.
Squared error needs no histogram and uses the fast path in ``runs``.
"""

import copy
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fitloom.models.trees.criteria import (
    AbsoluteError,
    SquaredError,
    deviations_and_medians,
)
from fitloom.models.trees.growth import (
    Amounts,
    TreeBuilder,
    Rules,
    segmented_argmax,
    left_right_sums,
    tie_threshold,
)
from fitloom.models.trees.runs import RankedColumns, grow_in_runs
from fitloom.models.trees.tree import Tree

CELLS_AT_ONCE = 2**14
# A lookup table of all possible keys is faster than sorting, up to this many table entries per input key.
TABLE_ENTRIES_PER_KEY = 16
# A subtree with less than this fraction of a task's rows is grown on a copy of its rows.
MAX_COPIED_SHARE = 0.25


def midpoints(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return midpoint thresholds, falling back to ``low`` where no float lies between the two values."""
    mid = low / 2 + high / 2
    return np.where((low <= mid) & (mid < high), mid, low)


def numbered(keys: np.ndarray, n_keys: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and inverse indices, like ``np.unique``, for keys in ``[0, n_keys)``."""
    if n_keys <= TABLE_ENTRIES_PER_KEY * keys.size:
        is_present = np.zeros(n_keys, bool)
        codes = np.empty(n_keys, np.intp)
        is_present[keys] = True
        distinct = np.flatnonzero(is_present)
        codes[distinct] = np.arange(len(distinct))
        return distinct, codes.take(keys)
    n_bits = keys.size.bit_length()
    if n_keys >> 63 - n_bits:
        return np.unique(keys, return_inverse=True)
    packed = keys.ravel() << n_bits
    packed |= np.arange(keys.size)
    packed.sort()
    sorted_keys = packed >> n_bits
    is_first = np.ones(keys.size, bool)
    codes = np.empty(keys.size, np.intp)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_first[1:])
    codes[packed & (1 << n_bits) - 1] = np.cumsum(is_first) - 1
    return sorted_keys.compress(is_first), codes.reshape(keys.shape)


class _Members(NamedTuple):
    """A subset of a tree's rows, each with its offset into the flattened rank matrix, node, target and weight."""

    first_cells: np.ndarray
    nodes: np.ndarray
    y: np.ndarray
    weights: np.ndarray

    def cells(self, features: np.ndarray) -> np.ndarray:
        """Return each row's flat index into the rank matrix, given one feature per node."""
        return features.astype(np.intp, copy=False).take(self.nodes) + self.first_cells

    def within(self, nodes: np.ndarray, n_nodes: int) -> "_Members":
        """Filter to the rows in ``nodes`` and reindex those nodes from 0."""
        if len(nodes) == n_nodes:
            return self
        new_ids = np.full(n_nodes, -1)
        new_ids[nodes] = np.arange(len(nodes))
        new_ids = new_ids.take(self.nodes)
        selected = np.flatnonzero(new_ids >= 0)
        remapped = self._replace(nodes=new_ids)
        return (
            remapped
            if len(selected) == len(new_ids)
            else _Members(*(column.take(selected) for column in remapped))
        )


class _SumScorer:
    """Scores nodes and candidate splits from a criterion's aggregated statistics."""

    def __init__(self, rules: Rules, members: _Members):
        self._rules = rules
        self._members = members
        self._n_sums = rules.n_sums
        self._amounts = Amounts(*rules.criterion.amounts(members.y, members.weights))

    def of_nodes(self, n_nodes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's prediction, rounding tolerance for gains, and size."""
        criterion = self._rules.criterion
        totals = self._amounts.sums_by(self._members.nodes, n_nodes, self._n_sums)
        return criterion.value(totals), criterion.noise(totals), criterion.size(totals)

    def gains_between(
        self, split_masks: Iterable[np.ndarray], n_nodes: int
    ) -> np.ndarray:
        """Return the per-node gain of each split, given as a mask that assigns rows to the left (0) or right (1)."""
        stats, labels = self._amounts
        offsets = 2 * (
            self._members.nodes
            if labels is None
            else labels * n_nodes + self._members.nodes
        )
        n_bins = 2 * n_nodes * self._n_sums // len(stats)
        sums = [
            np.bincount(bins, stat, n_bins)
            for bins in map(offsets.__add__, split_masks)
            for stat in stats
        ]
        return self._rules.gains(
            *np.reshape(sums, (-1, self._n_sums, n_nodes, 2))
            .transpose(3, 1, 0, 2)
            .copy()
        )

    def gains(self, entries: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the gain of splitting after each histogram bin.

        ``entries`` holds the rows' bin indices, and ``lengths`` the number of bins in each (feature, node) segment.
        """
        return self._rules.gains(
            *left_right_sums(
                self._amounts.sums_by(entries, lengths.sum(), self._n_sums), lengths
            )
        )


class _MedianScorer:
    """Scores nodes and candidate splits by their exact absolute deviation from the median."""

    def __init__(self, rules: Rules, members: _Members):
        self._rules, self._members = rules, members

    def _in_order(
        self, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the targets and weights sorted by group, along with the group boundaries."""
        order = groups.argsort(axis=None) % groups.shape[-1]
        return (
            self._members.y[order],
            self._members.weights[order],
            np.append(0, np.bincount(groups.ravel()).cumsum()),
        )

    def of_nodes(self, n_nodes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        y, weights, bounds = self._in_order(self._members.nodes)
        deviations, lower_median = deviations_and_medians(
            y, weights, bounds[:-1], bounds[1:]
        )
        _, neg_upper_median = deviations_and_medians(
            -y, weights, bounds[:-1], bounds[1:]
        )
        noise = self._rules.criterion.rounding * np.abs(deviations)
        return (
            (lower_median / 2 - neg_upper_median / 2)[:, None],
            noise,
            np.add.reduceat(weights, bounds[:-1]),
        )

    def gains(self, entries: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        y, weights, bounds = self._in_order(entries)
        splits = bounds[1:]
        segment_bounds = bounds[np.append(0, np.cumsum(lengths))]
        starts = segment_bounds[:-1].repeat(lengths)
        ends = segment_bounds[1:].repeat(lengths)
        (left, right), _ = deviations_and_medians(
            y, weights, np.stack([starts, splits]), np.stack([splits, ends])
        )
        cumsum = np.append(0, np.cumsum(weights))
        too_small = (
            np.minimum(cumsum[splits] - cumsum[starts], cumsum[ends] - cumsum[splits])
            < self._rules.min_leaf
        )
        return np.where(
            too_small,
            -np.inf,
            left[np.cumsum(lengths) - 1].repeat(lengths) - left - right,
        )


def _make_scorer(rules: Rules, members: _Members) -> _SumScorer | _MedianScorer:
    return (
        _MedianScorer if isinstance(rules.criterion, AbsoluteError) else _SumScorer
    )(rules, members)


def _dense_rank(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each element's dense rank, in the smallest dtype that fits.

    Hash-based dictionary encoding leaves only the distinct values to sort.
    """
    encoded = pa.array(column).dictionary_encode()
    values, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return values, ranks.astype(np.min_scalar_type(len(values))).take(
        encoded.indices.to_numpy()
    )


class RankedRows:
    """A task's rows, with each feature value replaced by its dense rank within that feature."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        distinct, ranks = zip(*map(_dense_rank, x.T))
        self._ranks = np.ascontiguousarray(np.stack(ranks).T)
        self._y = y
        self._width = x.shape[1]
        self._values = np.concatenate(distinct)
        self._n_values = np.array(list(map(len, distinct)))
        self._lowest = np.cumsum(self._n_values) - self._n_values
        self._is_above_lowest = np.packbits(self._ranks > 0, axis=1, bitorder="little")

    @cached_property
    def _columns(self) -> RankedColumns:
        return RankedColumns(self._ranks, self._n_values)

    def _thresholds(self, features: np.ndarray, split_ranks: np.ndarray) -> np.ndarray:
        return midpoints(
            *self._values.take(self._lowest[features] + split_ranks, mode="clip")
        )

    def _only(self, rows: np.ndarray) -> "RankedRows":
        """Return a contiguous copy of the given rows to improve CPU cache locality for a small subtree."""
        subset = copy.copy(self)
        subset._ranks, subset._y = self._ranks.take(rows, axis=0), self._y.take(rows)
        subset._is_above_lowest = self._is_above_lowest.take(rows, axis=0)
        return subset

    def grow(self, builder: TreeBuilder, rows: np.ndarray, weights: np.ndarray) -> Tree:
        """Grow a subtree to completion on ``rows``, which must not be empty."""
        if isinstance(builder.rules.criterion, SquaredError):
            return grow_in_runs(
                builder,
                self._columns,
                rows,
                self._y[rows],
                weights.astype(float),
                self._thresholds,
            )
        if len(rows) < MAX_COPIED_SHARE * len(self._y):
            return self._only(rows).grow(builder, np.arange(len(rows)), weights)
        members = _Members(
            rows * self._width,
            np.zeros(len(rows), np.intp),
            self._y[rows],
            weights.astype(float),
        )
        while n_nodes := builder.n_nodes:
            values, noise, sizes = _make_scorer(builder.rules, members).of_nodes(
                n_nodes
            )
            ref_target = np.empty(n_nodes, members.y.dtype)
            is_impure = np.zeros(n_nodes, bool)
            ref_target[members.nodes] = members.y
            is_impure[
                members.nodes.compress(members.y != ref_target.take(members.nodes))
            ] = True
            members = self._split(
                builder, members, is_impure & builder.worth_searching(sizes), noise
            )
            builder.close_level(values)
        return builder.tree()

    def _split(
        self,
        builder: TreeBuilder,
        members: _Members,
        is_eligible: np.ndarray,
        noise: np.ndarray,
    ) -> _Members:
        """Propose the best split for each eligible node and return the row assignments for the next level."""
        eligible = np.flatnonzero(is_eligible)
        positions = np.cumsum(is_eligible) - 1
        members, max_left_rank = members.within(eligible, builder.n_nodes), np.zeros(
            builder.n_nodes, self._ranks.dtype
        )

        def get_members(nodes: np.ndarray) -> _Members:
            return members.within(positions.take(nodes), len(eligible))

        for nodes, features in builder.turns(
            is_eligible, lambda ids: self._varying(get_members(ids), len(ids))
        ):
            gains, best_features, ranks = self._best_cuts(
                builder.rules, get_members(nodes), features, noise[nodes]
            )
            max_left_rank[nodes] = ranks[0]
            builder.offer(
                nodes,
                gains,
                best_features,
                self._thresholds(best_features, ranks),
                noise[nodes],
            )
        parents = np.flatnonzero(builder.is_split)
        active = get_members(parents)
        is_right = self._ranks.take(
            active.cells(builder.feature[parents])
        ) > max_left_rank[parents].take(active.nodes)
        return active._replace(nodes=2 * active.nodes + is_right)

    def _varying(self, members: _Members, n_nodes: int) -> np.ndarray:
        """Return a mask of the non-constant features in each node."""
        ref_row = np.empty(n_nodes, np.intp)
        is_varying = np.zeros((n_nodes, self._width), bool)
        ranks = self._ranks
        ref_row[members.nodes] = rows = members.first_cells // self._width
        mismatches = np.flatnonzero(
            ranks.take(rows, axis=0) != ranks.take(ref_row[members.nodes], axis=0)
        )
        positions, features = np.divmod(mismatches, self._width)
        is_varying[members.nodes[positions], features] = True
        return is_varying

    def _above_lowest(
        self, members: _Members, features: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each candidate column, yield a 0/1 mask of rows above the feature's minimum, read from packed bits."""
        byte_offsets = (
            members.first_cells // self._width * self._is_above_lowest.shape[1]
        )
        for candidates in features.T:
            nodes = members.nodes if (candidates != candidates[0]).any() else 0
            packed = self._is_above_lowest.take(
                (candidates >> 3).take(nodes) + byte_offsets
            )
            yield packed >> (candidates & 7).astype(np.uint8).take(nodes) & 1

    def _best_cuts(
        self, rules: Rules, members: _Members, features: np.ndarray, noise: np.ndarray
    ) -> tuple:
        """Return the gain, feature and adjacent ranks of each node's best split. Ties go to the earlier candidate."""
        gains = np.empty(features.shape)
        n_bins = self._n_values.take(features)
        lower = np.zeros(features.shape, np.intp)
        upper = np.ones(features.shape, np.intp)
        if (
            not isinstance(rules.criterion, AbsoluteError)
            and 2 * np.count_nonzero(n_bins <= 2) > n_bins.size
        ):
            # Binary features have only one possible split, so they need no histogram.
            gains[:] = (
                _SumScorer(rules, members)
                .gains_between(self._above_lowest(members, features), len(features))
                .T
            )
            n_bins[n_bins <= 2] = 0
        # Batch features of similar cardinality, since low-cardinality features need no sort.
        sorted_keys = np.sort(
            n_bins * n_bins.shape[1] + np.arange(n_bins.shape[1]), axis=1
        ).T[::-1]
        needs_histogram = sorted_keys >= n_bins.shape[1]
        order = (
            sorted_keys[: np.count_nonzero(needs_histogram.any(axis=1))]
            % n_bins.shape[1]
        )
        n_done = 0
        while n_done < len(order):
            nodes = np.flatnonzero(needs_histogram[n_done])
            active = members.within(nodes, len(features))
            batch = (
                nodes,
                order[n_done : n_done + max(CELLS_AT_ONCE // len(active.y), 1), nodes],
            )
            gains[batch], lower[batch], upper[batch] = self._cuts_in(
                rules, active, features[batch], noise[nodes]
            )
            n_done += len(batch[1])
        best = np.arange(len(features)), (
            gains >= tie_threshold(gains.max(axis=1), noise)[:, None]
        ).argmax(axis=1)
        return gains[best], features[best], np.stack([lower[best], upper[best]])

    def _cuts_in(
        self, rules: Rules, members: _Members, features: np.ndarray, noise: np.ndarray
    ) -> tuple:
        """Return the best split's gain and adjacent ranks for each entry of ``features`` (one column per node)."""
        n_bins = self._n_values[features]
        ends = np.cumsum(n_bins)
        starts = ends.reshape(n_bins.shape) - n_bins
        keys = np.empty((len(features), len(members.y)), np.int64)
        for candidates, key_offsets, candidate_keys in zip(features, starts, keys):
            np.add(
                key_offsets.take(members.nodes),
                self._ranks.take(members.cells(candidates)),
                out=candidate_keys,
            )
        distinct, entries = numbered(keys, int(ends[-1]))
        lengths = np.diff(distinct.searchsorted(ends), prepend=0)
        gains = _make_scorer(rules, members).gains(entries, lengths)
        splits = segmented_argmax(
            gains, lengths, np.tile(noise, len(features))
        ).reshape(features.shape)
        return (
            gains.take(splits),
            distinct.take(splits) - starts,
            distinct.take(splits + 1, mode="clip") - starts,
        )
