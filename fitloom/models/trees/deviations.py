"""Exact absolute-error split search for nodes too large for a single task, without shuffling their rows.

The cost of a split is the sum of absolute deviations of each side from its median, which cannot be computed from a
fixed set of aggregates. However, a 2D histogram of counts and target sums, by feature range and target bin, gives lower
and upper bounds on that cost: only the bin containing a side's median is uncertain. Each pass prunes the ranges that
cannot contain the best split and subdivides the rest, along with their median bins, until the best split and its cost
are known exactly.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from fitloom.models.blocks import Block
from fitloom.models.passes import Fit, batch_by_size
from fitloom.models.trees.branches import midpoints
from fitloom.models.trees.criteria import TINY
from fitloom.models.trees.growth import MAX_REQUEST_BYTES, Frontier, Rules
from fitloom.models.trees.tree import CODES, MAX_BINS, TIE_TOLERANCE
from fitloom.operators.space import group_indices_by_label

# Preferred number of ranges and cells per histogram. A histogram is larger when many candidate ranges remain, and is
# split in half if it exceeds MAX_CELLS.
USUAL_RANGES = 128
USUAL_CELLS = 2**14
MAX_CELLS = 2**18
MIN_PARTS = 4


class _HistogramSpec(NamedTuple):
    """Histogram layout for ``feature``, which is candidate number ``turn`` of the node at frontier index ``place``.

    Edges are inclusive upper bounds. If ``value_edges`` is None, the blocks' precomputed bins are used as the ranges.
    ``in_play`` marks the ranges that may still contain the best split, in their interior or at their upper boundary.
    """

    place: int
    turn: int
    feature: int
    value_edges: np.ndarray | None
    target_edges: np.ndarray
    in_play: np.ndarray

    @property
    def n_cells(self) -> int:
        return len(self.in_play) * (len(self.target_edges) + 1)


@dataclass
class _Extents:
    """Minimum and maximum value per group."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, group_ids: np.ndarray, values: np.ndarray, n_groups: int) -> "_Extents":
        low = np.full(n_groups, np.inf)
        high = np.full(n_groups, -np.inf)
        np.minimum.at(low, group_ids, values)
        np.maximum.at(high, group_ids, values)
        return cls(low, high)

    @property
    def occurs(self) -> np.ndarray:
        return self.low <= self.high

    def __getitem__(self, index: np.ndarray) -> "_Extents":
        return _Extents(self.low[index], self.high[index])

    def __or__(self, other: "_Extents") -> "_Extents":
        return _Extents(
            np.minimum(self.low, other.low), np.maximum(self.high, other.high)
        )

    def edges(self, n_parts: int) -> np.ndarray:
        """Return edges that separate the groups and subdivide each evenly. Each group's minimum gets its own bin."""
        fractions = np.linspace(0, 1, n_parts + 1)
        low = self.low[:, None]
        high = self.high[:, None]
        return np.union1d(
            np.clip(low * (1 - fractions) + high * fractions, low, high),
            np.nextafter(low, -np.inf),
        )


@dataclass
class _Table:
    """Histogram of a node's row counts (``sums[0]``) and target sums (``sums[1]``) over non-empty ranges and bins."""

    values: _Extents
    targets: _Extents
    sums: np.ndarray

    @classmethod
    def of_rows(
        cls,
        spec: _HistogramSpec,
        ranges: np.ndarray,
        x: np.ndarray,
        y: np.ndarray,
        weights: np.ndarray,
    ) -> "_Table":
        bins = spec.target_edges.searchsorted(y)
        values = _Extents.of(ranges, x, len(spec.in_play))
        targets = _Extents.of(bins, y, len(spec.target_edges) + 1)
        row_pos = np.cumsum(values.occurs)
        col_pos = np.cumsum(targets.occurs)
        cells = (row_pos[ranges] - 1) * col_pos[-1] + col_pos[bins] - 1
        sums = [
            np.bincount(cells, amounts, row_pos[-1] * col_pos[-1])
            for amounts in (weights, weights * y)
        ]
        return cls(values, targets, np.reshape(sums, (2, row_pos[-1], col_pos[-1])))

    def __add__(self, other: "_Table") -> "_Table":
        values = self.values | other.values
        targets = self.targets | other.targets
        sums = np.zeros((2, values.occurs.sum(), targets.occurs.sum()))
        for table in (self, other):
            sums[
                :,
                *np.ix_(
                    table.values.occurs[values.occurs],
                    table.targets.occurs[targets.occurs],
                ),
            ] += table.sums
        return _Table(values, targets, sums)


class _Deviations(NamedTuple):
    """Bounds on the sum of absolute deviations from the median, and the median's bin, for each set of rows."""

    least: np.ndarray
    most: np.ndarray
    bins: np.ndarray
    is_exact: np.ndarray

    @classmethod
    def of(
        cls, sums: np.ndarray, targets: _Extents, shift: np.ndarray | float = 0.0
    ) -> "_Deviations":
        """Bound each set's total deviation: the target sum of its upper half minus that of its lower half.

        ``shift`` is the number of rows to move from the upper half to the lower half.
        """
        cum_sums = sums.cumsum(axis=-1)
        n_lower = cum_sums[0, :, -1] / 2 + shift
        bins = (cum_sums[0, :, :-1] < n_lower[:, None]).sum(axis=1)
        (count, total), (cum_count, cum_total) = (
            stats[:, np.arange(len(bins)), bins] for stats in (sums, cum_sums)
        )
        extents = targets[bins]
        n_taken = n_lower - (cum_count - count)
        base_cost = cum_sums[1, :, -1] - 2 * (cum_total - total)
        lower_bound = base_cost - 2 * total * (n_taken / np.maximum(count, TINY))
        upper_bound = base_cost - 2 * np.maximum(
            n_taken * extents.low, total - (count - n_taken) * extents.high
        )
        is_exact = (extents.low == extents.high) | (n_taken == count) | (count <= 1)
        return cls(
            lower_bound, np.where(is_exact, lower_bound, upper_bound), bins, is_exact
        )


class _ExactSplit(NamedTuple):
    """A split whose cost is known exactly. Instances sort in tie-breaking order."""

    turn: int
    threshold: float
    cost: float
    gain: float
    sums_below: tuple[float, float]


class _SplitCostBounds:
    """Cost bounds for the split at each histogram range's upper boundary and for the splits in its interior.

    With medians a and b on the two sides, a row inside a range costs at least its mean distance from them minus half
    of ``|a - b|``. The interior bound therefore adds each such row to both sides at half weight, and shifts the two
    medians apart by a quarter of the range's row count, in whichever direction costs less. The medians of all interior
    splits lie between those of the two directions.
    """

    def __init__(self, rules: Rules, spec: _HistogramSpec, table: _Table):
        self.grid = spec
        is_candidate = spec.in_play[table.values.occurs]
        below = table.sums.cumsum(axis=1)
        inside = table.sums
        above = below[:, -1:] - below
        self.sums_below = below.sum(axis=-1)
        n_below, n_inside, n_above = (
            side[0].sum(axis=-1) for side in (below, inside, above)
        )
        self.values = table.values[table.values.occurs]
        self.targets = table.targets[table.targets.occurs]
        self.thresholds = midpoints(
            self.values.high, np.append(self.values.low[1:], np.inf)
        )
        self.noise = rules.criterion.rounding * self.sums_below[1, -1]

        self.node, left, right = (
            _Deviations.of(sums, self.targets) for sums in (below[:, -1:], below, above)
        )
        is_allowed = is_candidate & (np.minimum(n_below, n_above) >= rules.min_leaf)
        self.least_at_end = np.where(is_allowed, left.least + right.least, np.inf)
        self.most_at_end = np.where(is_allowed, left.most + right.most, np.inf)
        self.is_exact = left.is_exact & right.is_exact & self.node.is_exact
        self.median_bins = np.stack([left.bins, right.bins])

        halves = (below - inside / 2, n_inside / 4), (above + inside / 2, -n_inside / 4)
        shifted = [
            [_Deviations.of(sums, self.targets, sign * shift) for sums, shift in halves]
            for sign in (-1, 1)
        ]
        can_split = (self.values.low < self.values.high) & (
            np.minimum(n_below, n_above + n_inside) > rules.min_leaf
        )
        lower_bound = np.min(
            [left.least + right.least for left, right in shifted], axis=0
        )
        self.least_inside = np.where(is_candidate & can_split, lower_bound, np.inf)
        self.median_spans = np.sort(
            [[side.bins for side in sides] for sides in shifted], axis=0
        )

    def certain_cuts(self, max_cost: float) -> Iterator[_ExactSplit]:
        for idx in np.flatnonzero(self.is_exact & (self.least_at_end <= max_cost)):
            cost = self.least_at_end[idx]
            sums = tuple(self.sums_below[:, idx])
            yield _ExactSplit(
                self.grid.turn,
                self.thresholds[idx],
                cost,
                self.node.least[0] - cost,
                sums,
            )

    def finer_grids(
        self, max_cost: float, exact_splits: Sequence[_ExactSplit]
    ) -> Iterator[_HistogramSpec]:
        """Yield refined specs for splits that could cost at most ``max_cost`` and beat all preceding exact splits."""
        max_costs = np.full(len(self.thresholds), max_cost)
        for split in exact_splits:
            is_later = (
                self.values.low > split.threshold
                if split.turn == self.grid.turn
                else split.turn < self.grid.turn
            )
            max_costs = np.where(
                is_later, np.minimum(max_costs, split.cost - self.noise), max_costs
            )
        is_open = self.least_inside <= max_costs
        yield from self._grids(
            np.flatnonzero(is_open | (self.least_at_end <= max_costs) & ~self.is_exact),
            is_open,
        )

    def _grids(
        self, ranges: np.ndarray, is_open: np.ndarray
    ) -> Iterator[_HistogramSpec]:
        if not len(ranges):
            return
        candidates = _Extents(
            np.where(is_open, self.values.low, self.values.high), self.values.high
        )[ranges]
        edges = candidates.edges(max(USUAL_RANGES // len(ranges), MIN_PARTS))
        spec = self.grid._replace(
            value_edges=edges,
            target_edges=self._target_edges(
                ranges, ranges[is_open[ranges]], USUAL_CELLS // len(edges)
            ),
            in_play=np.append(
                candidates.low[candidates.high.searchsorted(edges)] <= edges, False
            ),
        )
        if spec.n_cells <= MAX_CELLS or len(ranges) == 1:
            yield spec
        else:
            for half in np.array_split(ranges, 2):
                yield from self._grids(half, is_open)

    def _target_edges(
        self, ranges: np.ndarray, open_ranges: np.ndarray, n_bins: int
    ) -> np.ndarray:
        """Subdivide the median bins of boundary splits, and the possible median bins of splits in ``open_ranges``."""
        boundary_bins = np.union1d(self.median_bins[:, ranges], self.node.bins)
        first, last = self.median_spans[..., open_ranges].reshape(2, -1, 1)
        bins = np.arange(len(self.targets.low))
        inner_bins = np.setdiff1d(
            bins[((first <= bins) & (bins <= last)).any(axis=0)], boundary_bins
        )
        n_parts = n_bins // (len(boundary_bins) + len(inner_bins))
        inner_edges = (
            self.targets[inner_bins].edges(n_parts)
            if n_parts >= MIN_PARTS
            else self.targets.high[inner_bins]
        )
        return np.union1d(
            self.targets[boundary_bins].edges(max(n_parts, MIN_PARTS)), inner_edges
        )


@dataclass
class _HistogramRequest:
    """Aggregation request that computes one histogram per spec in ``grids``."""

    rules: Rules
    counts_of: Callable[[Block], np.ndarray]
    frontier: Frontier
    grids: Sequence[_HistogramSpec]

    @property
    def n_bytes(self) -> int:
        return (
            16 * sum(spec.n_cells for spec in self.grids)
            + 3 * self.frontier.places.nbytes
        )

    def measure(self, block: Block) -> list[_Table]:
        counts = self.counts_of(block)
        frontier_rows, node_indices = self.frontier.reach(
            block.x, np.flatnonzero(counts)
        )
        indices_by_node = dict(group_indices_by_label(node_indices))
        tables = []
        y = block.y - self.rules.criterion.origin
        weights = counts.astype(float)
        for spec in self.grids:
            rows = frontier_rows[indices_by_node.get(spec.place, slice(0))]
            x = block.x[rows, spec.feature]
            edges = spec.value_edges
            ranges = (
                block.carries[CODES][rows, spec.feature]
                if edges is None
                else edges.searchsorted(x)
            )
            tables.append(_Table.of_rows(spec, ranges, x, y[rows], weights[rows]))
        return tables

    def finish(self, merged_tables: list[_Table]) -> list[_SplitCostBounds]:
        """Compute split cost bounds from the merged histograms, skipping nodes with a constant target."""
        return [
            _SplitCostBounds(self.rules, spec, table)
            for spec, table in zip(self.grids, merged_tables)
            if table.targets.low.min() < table.targets.high.max()
        ]


@dataclass
class _NodeSplitSearch:
    """Branch-and-bound search state for one node.

    ``best`` is an upper bound on the optimal cost. ``certain`` holds exact splits, each cheaper than those before it.
    """

    best: float = np.inf
    noise: float = 0.0
    certain: list[_ExactSplit] = field(default_factory=list)

    def narrow(self, cost_bounds: Sequence[_SplitCostBounds]) -> list[_HistogramSpec]:
        """Update the search with one pass's cost bounds and return the histogram specs for the next pass."""
        self.best = min(
            self.best, *(bounds.most_at_end.min() for bounds in cost_bounds)
        )
        self.noise = cost_bounds[0].noise
        gain = min(bounds.node.most[0] for bounds in cost_bounds) - self.best
        max_cost = min(
            self.best + TIE_TOLERANCE * max(gain, 0) + self.noise, np.finfo(float).max
        )
        splits = sorted(
            [
                *self.certain,
                *(
                    split
                    for bounds in cost_bounds
                    for split in bounds.certain_cuts(max_cost)
                ),
            ]
        )
        self.certain = []
        for split in splits:
            if split.cost <= (
                self.certain[-1].cost - self.noise if self.certain else max_cost
            ):
                self.certain.append(split)
        return [
            spec
            for bounds in cost_bounds
            for spec in bounds.finer_grids(max_cost, self.certain)
        ]


def find_absolute_error_splits(
    rules: Rules,
    get_counts: Callable[[Block], np.ndarray],
    frontier: Frontier,
    features: np.ndarray,
) -> Fit[tuple | None]:
    """Find the best absolute-error split for each frontier node.

    ``features`` has one row of candidate features per node. ``get_counts`` returns how many times each row of a block
    appears in the tree's sample.

    Return the frontier indices of the splittable nodes, the left-side sums of their best splits, and those splits'
    ``(gains, features, thresholds, noise)``. Return None if no node can be split.
    """
    target_edges = rules.criterion.edges - rules.criterion.origin
    all_ranges = np.ones(MAX_BINS, bool)
    specs = [
        _HistogramSpec(*idx, int(feature), None, target_edges, all_ranges)
        for idx, feature in np.ndenumerate(features)
    ]
    searches = [_NodeSplitSearch() for _ in features]
    while specs:
        batches = batch_by_size(
            (16 * spec.n_cells for spec in specs), MAX_REQUEST_BYTES
        )
        bounds_by_node = defaultdict(list)
        for cost_bounds in (
            yield [
                _HistogramRequest(rules, get_counts, frontier, specs[batch])
                for batch in batches
            ]
        ):
            for bounds in cost_bounds:
                bounds_by_node[bounds.grid.place].append(bounds)
        specs = [
            spec
            for i, cost_bounds in bounds_by_node.items()
            for spec in searches[i].narrow(cost_bounds)
        ]
    node_indices = np.flatnonzero([bool(search.certain) for search in searches])
    if not len(node_indices):
        return None
    candidates, thresholds, _, gains, sums_below = map(
        np.array, zip(*(searches[i].certain[0] for i in node_indices))
    )
    noise = np.array([searches[i].noise for i in node_indices])
    return (
        node_indices,
        sums_below.T,
        (gains, features[node_indices, candidates], thresholds, noise),
    )
