"""Exact split finding for nodes too large for a single task, using only aggregates so that no rows are shuffled.

The first pass over a node aggregates its rows into value ranges for each candidate feature. This gives the gain of
each split between ranges and an upper bound on the gain of any split inside a range. Only ranges whose bound reaches
the best known gain are subdivided and aggregated again, until each holds a single value. Few ranges qualify, so the
number of passes is logarithmic in the row count, and the result matches an exhaustive search over all thresholds.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields, replace
from functools import partial
from typing import NamedTuple

import numpy as np

from fitloom.functions.arrays import chunks
from fitloom.functions.randomness import bootstrap_counts
from fitloom.models.base import Sample
from fitloom.models.blocks import Block
from fitloom.models.passes import Fit
from fitloom.models.trees.branches import midpoints, numbered
from fitloom.models.trees.criteria import AbsoluteError
from fitloom.models.trees.deviations import find_absolute_error_splits
from fitloom.models.trees.growth import (
    MAX_REQUEST_BYTES,
    Amounts,
    Frontier,
    TreeBuilder,
    Rules,
    children_sums,
    segmented_argmax,
    derive_root_seed,
    left_right_sums,
    tie_threshold,
)
from fitloom.models.trees.tree import CODES, MAX_BINS, UNLIMITED, Tree

PARTS_PER_RANGE = 64
# Ranges with few rows are subdivided finely enough that one pass almost always separates all their values.
FEW_ROWS = 256
MAX_SUBDIVISIONS = 2**30
# Searches over at most this many cells aggregate by distinct value in the first pass.
FEW_CELLS = 2**12


@dataclass(frozen=True)
class TreeSpec:
    """Configuration for growing a tree on ``sample`` or on a bootstrap resample of it.

    Nodes with at most ``bud_rows`` rows are grown as subtrees within a task. For larger nodes, the split search starts
    with at most ``n_bins`` ranges per feature.
    """

    rules: Rules
    sample: Sample
    seed: int
    bootstrap: bool
    bud_rows: int
    n_bins: int

    def counts(self, block: Block) -> np.ndarray:
        """Return how many times each row occurs in the tree's training sample."""
        counts = self.sample.weights(block)
        return (
            counts * bootstrap_counts(block.bits, self.seed)
            if self.bootstrap
            else counts
        )


class SubtreeRoot(NamedTuple):
    """A leaf of the top tree from which a subtree will be grown."""

    node: int
    depth: int
    luck: int
    size: float


@dataclass
class Ranges:
    """Value ranges from ``low`` to ``high`` with the ``sums`` of their rows, sorted by key and value.

    ``ideal`` is a range's purity if every row were its own leaf. A range is open while it may contain a better split.
    """

    key: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray
    ideal: np.ndarray
    is_open: np.ndarray

    @classmethod
    def of_rows(
        cls,
        rules: Rules,
        keys: np.ndarray,
        values: np.ndarray,
        y: np.ndarray,
        weights: np.ndarray,
    ) -> "Ranges":
        """Aggregate rows into one range per distinct key."""
        n_keys = int(keys.max(initial=-1)) + 1
        distinct, groups = (
            (np.arange(n_keys), keys)
            if n_keys * rules.n_sums < len(keys)
            else numbered(keys, n_keys)
        )
        low = np.full(len(distinct), np.inf)
        high = np.full(len(distinct), -np.inf)
        # An unpickled array has its own copy of the dtype, which makes ``ufunc.at`` take a much slower path.
        values = values.view(values.dtype.type)
        np.minimum.at(low, groups, values)
        np.maximum.at(high, groups, values)
        sums = Amounts(*rules.criterion.amounts(y, weights)).sums_by(
            groups, len(distinct), rules.n_sums
        )
        sizes = rules.criterion.size(sums)
        purity = rules.criterion.row_purity(y)
        ideal = (
            np.bincount(groups, weights * purity, len(distinct))
            if np.ndim(purity)
            else sizes * purity
        )
        return cls(distinct, low, high, sums, ideal, np.ones(len(distinct), bool)).take(
            np.flatnonzero(sizes > 0)
        )

    @classmethod
    def joined(cls, *parts: "Ranges") -> "Ranges":
        ranges = cls(
            *(
                np.concatenate([getattr(part, field.name) for part in parts], axis=-1)
                for field in fields(cls)
            )
        )
        return ranges.take(np.lexsort((ranges.low, ranges.key)))

    def take(self, indices: np.ndarray) -> "Ranges":
        return Ranges(
            *(
                getattr(self, field.name).take(indices, axis=-1)
                for field in fields(self)
            )
        )

    def merged(self, starts: np.ndarray) -> "Ranges":
        """Merge consecutive ranges into one range per segment, given the segment offsets ``starts``."""
        reducers = (np.minimum, np.minimum, np.maximum, np.add, np.add, np.logical_or)
        columns = (getattr(self, field.name) for field in fields(self))
        return Ranges(
            *(
                reducer.reduceat(column, starts, axis=-1)
                for reducer, column in zip(reducers, columns)
            )
        )

    def __add__(self, other: "Ranges") -> "Ranges":
        """Combine two blocks' ranges, merging open ranges by key and closed, single-value ranges by key and value."""
        both = Ranges.joined(self, other)
        is_boundary = (both.key[1:] != both.key[:-1]) | ~both.is_open[1:] & (
            both.low[1:] != both.low[:-1]
        )
        return both.merged(np.flatnonzero(np.append(len(both.key) > 0, is_boundary)))


class _Division(NamedTuple):
    """The plan for one pass: which open ranges to subdivide, their resolution, and the maximum number of subranges."""

    chosen: np.ndarray
    fineness: np.ndarray
    n_ranges: int

    @classmethod
    def of(cls, ranges: Ranges, rules: Rules) -> "_Division":
        """Select the open ranges that fit in one pass, smallest first to keep the number of open ranges low."""
        open_indices = np.flatnonzero(ranges.is_open)
        sizes = rules.criterion.size(ranges.sums[:, open_indices])
        n_parts = np.where(sizes <= FEW_ROWS, sizes, PARTS_PER_RANGE)
        order = np.argsort(sizes, kind="stable")
        batch = np.sort(
            order[
                np.cumsum(n_parts[order]) - n_parts[order]
                <= MAX_REQUEST_BYTES // _range_bytes(rules)
            ]
        )
        resolution = np.where(sizes <= FEW_ROWS, MAX_SUBDIVISIONS, PARTS_PER_RANGE - 1)
        return cls(open_indices[batch], resolution[batch], int(n_parts[batch].sum()))


def _range_bytes(rules: Rules) -> int:
    return 8 * (rules.n_sums + 5)


@dataclass
class _SplitSearch:
    """A split search over a batch of nodes at one level, which also serves as its own aggregation request.

    ``features`` has one row of candidate features per node. A range's key encodes its node, candidate and bin.
    ``ranges`` is None before the first pass. If ``n_values``, an upper bound on the number of values, is set, that
    pass aggregates by distinct value.
    """

    seedling: TreeSpec
    frontier: Frontier
    features: np.ndarray
    n_values: int | None
    ranges: Ranges | None = None
    division: _Division | None = None

    def passes(self) -> Fit[None]:
        (self.ranges,) = yield [self]
        while self.ranges.is_open.any():
            self.division = _Division.of(self.ranges, self.seedling.rules)
            (self.ranges,) = yield [self]

    @property
    def n_bytes(self) -> int:
        if self.ranges is None:
            n_ranges = self.n_values or self.features.size * self.seedling.n_bins
        else:
            n_ranges = len(self.ranges.key) + self.division.n_ranges
        return (
            n_ranges * _range_bytes(self.seedling.rules)
            + 3 * self.frontier.places.nbytes
        )

    def measure(self, block: Block) -> list[Ranges]:
        """Aggregate the block's rows by value range for each candidate feature.

        The first pass also returns each node's target range, unless the sums already show whether a node is pure.
        """
        counts = self.seedling.counts(block)
        rules = self.seedling.rules
        rows, positions = self._way().reach(block.x, np.flatnonzero(counts > 0))
        y = block.y.take(rows)
        weights = counts.take(rows).astype(float)
        parts = []
        values = block.x.T.ravel()
        codes = block.carries[CODES].T.ravel()
        key_offsets = (
            np.arange(self.features.size).reshape(self.features.shape) * MAX_BINS
        )
        aggregate = self._by_value if self.n_values else partial(Ranges.of_rows, rules)
        for candidate, selected in self._turns(positions):
            nodes = positions[selected]
            cells = (self.features[:, candidate] * len(counts)).take(nodes)
            keys = key_offsets[:, candidate].take(nodes)
            cells += rows[selected]
            keys += codes.take(cells)
            if self.ranges:
                parts += self._by_part(keys, cells, block, counts)
            else:
                parts.append(aggregate(keys, values.take(cells), y, weights))
        if self.ranges or rules.criterion.shows_mixing:
            return [Ranges.joined(*parts)]
        return [
            Ranges.joined(*parts),
            Ranges.of_rows(rules, positions, y.astype(float), y, weights),
        ]

    def _way(self) -> Frontier:
        """Return the frontier for this pass. Later passes only need nodes that have a range to subdivide."""
        if self.ranges is None:
            return self.frontier
        routes, positions = self.frontier
        leaves = np.flatnonzero(
            np.isin(positions, self._places(self.ranges)[self.division.chosen])
        )
        return Frontier.of(routes, leaves, positions[leaves])

    def _turns(self, positions: np.ndarray) -> Iterator[tuple[int, np.ndarray | slice]]:
        """Yield each candidate to aggregate with its rows. Later passes skip nodes where it is not subdivided."""
        is_active = np.full(self.features.shape, self.ranges is None)
        if self.ranges:
            is_active.flat[self.ranges.key[self.division.chosen] // MAX_BINS] = True
        for candidate, node_mask in enumerate(is_active.T):
            if node_mask.any():
                yield candidate, (
                    slice(None)
                    if node_mask.all()
                    else np.flatnonzero(node_mask.take(positions))
                )

    def _by_value(
        self, keys: np.ndarray, values: np.ndarray, y: np.ndarray, weights: np.ndarray
    ) -> Ranges:
        # Complex numbers act as a composite key: they sort by real part, then by imaginary part.
        distinct, groups = np.unique(keys + 1j * values, return_inverse=True)
        ranges = Ranges.of_rows(self.seedling.rules, groups, values, y, weights)
        return replace(
            ranges, key=distinct.real.astype(np.int64), is_open=~ranges.is_open
        )

    def _by_part(
        self, keys: np.ndarray, cells: np.ndarray, block: Block, counts: np.ndarray
    ) -> Iterator[Ranges]:
        """Aggregate only the ``cells`` inside the ranges being subdivided, keyed by range and subrange."""
        parents = self.ranges.take(self.division.chosen)
        n_ranges = np.bincount(parents.key, minlength=self.features.size * MAX_BINS)
        matched = np.flatnonzero((n_ranges > 0).take(keys))
        ends = np.cumsum(n_ranges)
        keys = keys.take(matched)
        cells = cells.take(matched)
        # Binary search over the ranges in each cell's bin; there is usually only one.
        values = block.x.T.take(cells)
        range_ids = (ends - n_ranges).take(keys)
        last_ids = (ends - 1).take(keys)
        for bit in reversed(range(int(n_ranges.max() - 1).bit_length())):
            probe_ids = np.minimum(range_ids + (1 << bit), last_ids)
            range_ids += (probe_ids - range_ids) * (
                parents.low.take(probe_ids) <= values
            )
        low = parents.low.take(range_ids)
        high = parents.high.take(range_ids)
        in_range = (low <= values) & (values <= high)
        half_widths = np.maximum(
            parents.high / 2 - parents.low / 2, np.finfo(float).smallest_subnormal
        )
        scaled = np.maximum(
            (values / 2 - low / 2) * in_range / half_widths.take(range_ids),
            values == high,
        )
        rows = cells - (self.features.take(parents.key // MAX_BINS) * len(counts)).take(
            range_ids
        )
        # Handle each resolution separately, so that coarse subranges are few enough to index without sorting.
        for resolution in np.unique(self.division.fineness):
            subset = np.flatnonzero(
                in_range & (self.division.fineness == resolution).take(range_ids)
            )
            subkeys = range_ids.take(subset) * (resolution + 1) + (
                scaled.take(subset) * resolution
            ).astype(np.int64)
            y, weights = (
                column.take(rows.take(subset)) for column in (block.y, counts)
            )
            subranges = Ranges.of_rows(
                self.seedling.rules,
                subkeys,
                values.take(subset),
                y,
                weights.astype(float),
            )
            parent_ids, subrange_ids = np.divmod(subranges.key, resolution + 1)
            yield replace(
                subranges, key=parent_ids * (MAX_SUBDIVISIONS + 1) + subrange_ids
            )

    def finish(self, total: list[Ranges]) -> Ranges:
        """Return the updated ranges after this pass. Pure nodes have no ranges."""
        if self.ranges is None:
            if self.seedling.rules.criterion.shows_mixing:
                return self._narrowed(total[0])
            new_ranges, targets = total
            is_impure = np.isin(
                self._places(new_ranges), targets.key[targets.low < targets.high]
            )
            return self._narrowed(new_ranges.take(np.flatnonzero(is_impure)))
        (new_ranges,), selected = total, self.division.chosen
        subranges = replace(
            new_ranges,
            key=self.ranges.key[selected[new_ranges.key // (MAX_SUBDIVISIONS + 1)]],
        )
        unchanged = self.ranges.take(
            np.delete(np.arange(len(self.ranges.key)), selected)
        )
        return self._narrowed(Ranges.joined(unchanged, subranges))

    def _places(self, ranges: Ranges) -> np.ndarray:
        return ranges.key // (MAX_BINS * self.features.shape[1])

    def _narrowed(self, ranges: Ranges) -> Ranges:
        """Close ranges that cannot contain the best split, and merge adjacent ranges if it cannot lie between them."""
        if not len(ranges.key):
            return ranges
        rules = self.seedling.rules
        criterion = self.seedling.rules.criterion
        positions = self._places(ranges)
        left, right = left_right_sums(
            ranges.sums, np.unique_counts(ranges.key // MAX_BINS).counts
        )
        preceding = left - ranges.sums
        gains = rules.gains(left, right)
        best_gains = np.full(len(self.features), -np.inf)
        np.maximum.at(best_gains, positions, gains)
        min_gain = tie_threshold(best_gains[positions], criterion.noise(left + right))
        may_contain_best = (
            criterion.ceiling(preceding, ranges.sums, right, ranges.ideal) >= min_gain
        )
        has_enough_rows = (
            np.minimum(criterion.size(left), criterion.size(right + ranges.sums))
            > rules.min_leaf
        )
        is_open = (
            ranges.is_open
            & (ranges.low < ranges.high)
            & may_contain_best
            & has_enough_rows
        )

        tied = np.flatnonzero((gains >= min_gain) & (gains > -np.inf))
        may_be_best = (np.diff(positions[tied], prepend=-1) > 0) | (
            np.diff(gains[tied], prepend=0) > 0
        )
        keep_boundary = is_open | np.append(
            is_open[1:] | (np.diff(ranges.key // MAX_BINS) > 0), True
        )
        keep_boundary[tied[may_be_best]] = True
        return replace(ranges, is_open=is_open).merged(
            np.append(0, np.flatnonzero(keep_boundary[:-1]) + 1)
        )

    def best_cuts(self) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Return the best split for each node that has ranges.

        The result holds the node positions, the left-child sums and a ``(gains, features, thresholds, noise)`` tuple.
        """
        rules, ranges = self.seedling.rules, self.ranges
        lengths = np.unique_counts(ranges.key // MAX_BINS).counts
        positions = self._places(ranges)
        left, right = left_right_sums(ranges.sums, lengths)
        gains = rules.gains(left, right)
        noise = rules.criterion.noise(left + right)
        per_feature = segmented_argmax(gains, lengths, noise[np.cumsum(lengths) - 1])
        n_candidates = np.unique_counts(positions[per_feature]).counts
        splits = per_feature[
            segmented_argmax(
                gains[per_feature], n_candidates, noise[per_feature[:: n_candidates[0]]]
            )
        ]
        thresholds = midpoints(
            ranges.high[splits], ranges.low.take(splits + 1, mode="clip")
        )
        features = self.features.take(ranges.key[splits] // MAX_BINS)
        return (
            positions[splits],
            left[:, splits],
            (gains[splits], features, thresholds, noise[splits]),
        )


def _best_cuts(
    spec: TreeSpec, frontier: Frontier, features: np.ndarray, n_rows: int
) -> Fit[tuple | None]:
    """Return ``_SplitSearch.best_cuts`` for a batch of nodes with ``n_rows`` in total, or None if none can be split."""
    if isinstance(spec.rules.criterion, AbsoluteError):
        return (
            yield from find_absolute_error_splits(
                spec.rules, spec.counts, frontier, features
            )
        )
    n_cells = n_rows * features.shape[1]
    search = _SplitSearch(
        spec, frontier, features, n_cells if n_cells <= FEW_CELLS else None
    )
    yield from search.passes()
    return search.best_cuts() if len(search.ranges.key) else None


@dataclass
class _RootSumsRequest:
    seedling: TreeSpec
    n_bytes: int = 2**13

    def measure(self, block: Block) -> np.ndarray:
        rules = self.seedling.rules
        amounts = Amounts(
            *rules.criterion.amounts(block.y, self.seedling.counts(block).astype(float))
        )
        return amounts.sums_by(np.zeros(len(block.y), np.intp), 1, rules.n_sums)

    def finish(self, total: np.ndarray) -> np.ndarray:
        return total


def grow_top_tree(spec: TreeSpec, n_rows: int) -> Fit[tuple[Tree, list[SubtreeRoot]]]:
    """Grow a tree down to its subtree roots, using blocks that hold bin ``CODES``. Small tables need no data pass.

    When the leaf count is limited, subtrees cannot grow independently, so only the tree's root can be a subtree root.
    """
    rules = spec.rules
    criterion = spec.rules.criterion
    builder, roots, offset = TreeBuilder(rules, derive_root_seed(spec.seed)), [], 0
    if n_rows <= spec.bud_rows:
        roots.append(SubtreeRoot(0, 0, int(builder.luck[0]), n_rows))
        builder.close_level(criterion.value(np.zeros((rules.n_sums, 1))))
        return builder.tree(), roots

    (totals,) = yield [_RootSumsRequest(spec)]
    bytes_per_node = rules.n_candidates * spec.n_bins * _range_bytes(rules)
    while builder.n_nodes:
        sizes, left_sums = criterion.size(totals), np.zeros_like(totals)
        is_splittable = criterion.is_mixed(totals) & builder.worth_searching(sizes)
        is_subtree = (
            is_splittable & (sizes <= spec.bud_rows) & (rules.max_leaves == UNLIMITED)
        )
        roots += [
            SubtreeRoot(offset + n, builder.depth, int(builder.luck[n]), sizes[n])
            for n in np.flatnonzero(is_subtree).tolist()
        ]
        for nodes, features in builder.turns(is_splittable & ~is_subtree):
            for batch in chunks(len(nodes), MAX_REQUEST_BYTES // bytes_per_node):
                frontier = builder.frontier(nodes[batch])
                n_batch_rows = int(sizes[nodes[batch]].sum())
                if result := (
                    yield from _best_cuts(
                        spec, frontier, features[batch].copy(), n_batch_rows
                    )
                ):
                    positions, batch_left_sums, splits = result
                    builder.offer(nodes[batch][positions], *splits)
                    left_sums[:, nodes[batch][positions]] = batch_left_sums
        values, totals, offset = (
            criterion.value(totals),
            children_sums(builder, totals, left_sums),
            offset + len(sizes),
        )
        builder.close_level(values)
    return builder.tree(), roots
