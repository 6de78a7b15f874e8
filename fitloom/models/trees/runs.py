"""Grow squared-error subtrees with an exact split search over rows grouped by node.

Each node's rows form a contiguous run, with targets centred on the node mean. A split's gain is then a squared prefix
sum scaled by the child sizes, so each candidate feature costs one sort and one cumulative sum. Mutually exclusive
indicator features are bundled into one column and scored together without sorting.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np

from fitloom.models.trees.growth import TreeBuilder, Rules, tie_threshold
from fitloom.models.trees.tree import Tree

# Approximate number of cells searched per chunk, sized to fit in the CPU cache.
CELLS_AT_ONCE = 2**15
# Runs with at least this many rows per distinct feature value use a histogram instead of a sort.
MIN_ROWS_PER_VALUE = 2


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _expand_runs(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Return the concatenated indices of the given runs."""
    indices = (starts - _starts(lengths) * step).repeat(lengths)
    indices += np.arange(0, len(indices) * step, step)
    return indices


def _chunk_runs(lengths: np.ndarray) -> Iterator[slice]:
    """Group consecutive runs that end in the same block of ``CELLS_AT_ONCE`` cells. A longer run gets its own chunk."""
    is_chunk_start = np.diff((np.cumsum(lengths) - 1) // CELLS_AT_ONCE, prepend=-1) > 0
    is_chunk_start[1:] |= lengths[:-1] > CELLS_AT_ONCE
    return (
        slice(*bounds)
        for bounds in pairwise([*np.flatnonzero(is_chunk_start).tolist(), len(lengths)])
    )


def _compute_split_gains(
    sums: np.ndarray, n_left: np.ndarray, n_rows: np.ndarray, min_leaf: float
) -> np.ndarray:
    """Compute each split's gain per row from the centred sum of one side, or -1 where a child is too small."""
    size_products = n_rows - n_left
    size_products *= n_left
    # The product of the child sizes shrinks with the smaller child, so one comparison checks both sides.
    is_too_small = size_products < (
        min_leaf * (n_rows - min_leaf) if min_leaf > 1 else 1
    )
    gains = sums * sums
    gains /= np.maximum(size_products, 1, out=size_products)
    np.putmask(gains, is_too_small, -1)
    return gains


class RankedColumns:
    """Rank-encoded feature matrix. ``column`` maps each feature to its column in ``cells``.

    The bundled (``shared``) columns come last and hold the ``code`` of the indicator that is set, or 0 if none is.
    Non-indicator features have code 0.
    """

    def __init__(self, ranks: np.ndarray, n_values: np.ndarray):
        multi_valued = np.flatnonzero(n_values > 2)
        indicators = np.flatnonzero(n_values == 2)
        self.n_values = n_values
        self.n_codes = len(indicators) + 1
        self.column, self.code = np.zeros((2, len(n_values)), np.intp)
        self.column[multi_valued], self.code[indicators] = np.arange(
            len(multi_valued)
        ), np.arange(1, self.n_codes)
        bundle_masks = np.zeros((len(indicators), (len(ranks) + 7) // 8), np.uint8)
        for i, feature in enumerate(indicators):
            is_set = np.packbits(ranks[:, feature] > 0)
            bundle = (bundle_masks[: i + 1] & is_set).any(axis=1).argmin()
            bundle_masks[bundle] |= is_set
            self.column[feature] = len(multi_valued) + bundle
        self.shared = range(
            len(multi_valued),
            len(multi_valued) + np.count_nonzero(bundle_masks.any(axis=1)),
        )
        dtype = np.promote_types(ranks.dtype, np.min_scalar_type(self.n_codes))
        self.cells = np.zeros((len(ranks), max(self.shared.stop, 1)), dtype)
        for feature in np.flatnonzero(n_values > 1):
            self.cells[:, self.column[feature]] += ranks[:, feature] * dtype.type(
                self.code[feature] or 1
            )


class _Level:
    """Split search state for one level. Each searched node is a run, with its ``lengths`` and ``totals`` entry."""

    def __init__(
        self,
        rules: Rules,
        columns: RankedColumns,
        cells,
        y,
        weights,
        lengths: np.ndarray,
        totals: np.ndarray,
    ):
        self._min_leaf = np.ceil(rules.min_leaf)
        self._columns = columns
        self._cells = cells
        self._lengths = lengths
        self._starts = _starts(lengths)
        self._sizes = rules.criterion.size(totals)
        # Centre twice: the first mean's rounding error scales with the targets' magnitude rather than their spread.
        y = y - rules.criterion.value(totals)[:, 0].repeat(lengths)
        y -= (np.add.reduceat(y * weights, self._starts) / self._sizes).repeat(lengths)
        y *= weights
        self._centred, self._weights = y, weights
        # Pack each row's weighted target and weight into a complex number to gather and sum both in one pass.
        self._amounts = np.empty(len(y), complex)
        self._amounts.real, self._amounts.imag = y, weights
        self._indicator_gains = self._rate_indicators()

    def _rate_indicators(self) -> np.ndarray:
        """Compute the gain per row of splitting on each indicator, indexed by run and indicator code."""
        n_codes = self._columns.n_codes
        gains = np.full((len(self._lengths), n_codes), -1.0)
        for runs in _chunk_runs(self._lengths) if self._columns.shared else ():
            lengths = self._lengths[runs]
            start = self._starts[runs.start]
            bin_offsets = np.arange(0, len(lengths) * n_codes, n_codes).repeat(lengths)
            rows, (sums, sizes) = slice(start, start + len(bin_offsets)), np.zeros(
                (2, len(lengths) * n_codes)
            )
            for column in self._columns.shared:
                bins = bin_offsets + self._cells[rows, column]
                sums += np.bincount(bins, self._centred[rows], len(sums))
                sizes += np.bincount(bins, self._weights[rows], len(sums))
            gains[runs] = _compute_split_gains(
                sums, sizes, self._sizes[runs].repeat(n_codes), self._min_leaf
            ).reshape(-1, n_codes)
        gains[:, 0] = -1
        return gains

    def varying(self, runs: np.ndarray) -> np.ndarray:
        """Return a mask of the features that may be non-constant in each run."""
        starts = self._starts[runs]
        lengths = self._lengths[runs]
        differs = self._cells.take(
            _expand_runs(starts, lengths), axis=0
        ) != self._cells.take(starts.repeat(lengths), axis=0)
        return np.logical_or.reduceat(differs, _starts(lengths))[
            :, self._columns.column
        ]

    def best_cuts(
        self, runs: np.ndarray, features: np.ndarray, noise: np.ndarray
    ) -> tuple:
        """Return the gain, feature and boundary ranks of each run's best split. Ties go to the earlier candidate."""
        columns = self._columns
        n_candidates = features.shape[1]
        noise = noise / self._sizes[runs]
        gains = self._indicator_gains.take(
            columns.code.take(features) + runs[:, None] * columns.n_codes
        ).ravel()
        left_ranks = np.zeros(features.size, np.intp)
        right_ranks = np.ones(features.size, np.intp)
        n_values = columns.n_values.take(features)
        is_dense = n_values <= (self._lengths[runs] // MIN_ROWS_PER_VALUE)[:, None]
        for search, mask in ((self._by_value, is_dense), (self._by_sort, ~is_dense)):
            pairs = np.flatnonzero(mask & (n_values > 2))
            run_indices = pairs // n_candidates
            pair_features = features.take(pairs)
            pair_runs = runs.take(run_indices)
            pair_noise = noise.take(run_indices)
            for chunk in (
                _chunk_runs(self._lengths.take(pair_runs)) if len(pairs) else ()
            ):
                idx = pairs[chunk]
                gains[idx], left_ranks[idx], right_ranks[idx] = search(
                    pair_runs[chunk], pair_features[chunk], pair_noise[chunk]
                )
        best_gain = gains.reshape(features.shape).max(axis=1)
        is_best = (
            gains.reshape(features.shape)
            >= np.maximum(tie_threshold(best_gain, noise), 0)[:, None]
        )
        best_pairs = is_best.argmax(axis=1) + np.arange(0, features.size, n_candidates)
        gains = np.where(
            best_gain < 0, -np.inf, gains.take(best_pairs) * self._sizes[runs]
        )
        return (
            gains,
            features.take(best_pairs),
            np.stack([left_ranks.take(best_pairs), right_ranks.take(best_pairs)]),
        )

    def _rows(self, runs: np.ndarray) -> np.ndarray | slice:
        starts = self._starts.take(runs)
        lengths = self._lengths.take(runs)
        return (
            _expand_runs(starts, lengths)
            if len(runs) > 1
            else slice(starts[0], starts[0] + lengths[0])
        )

    def _ranks(self, runs: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the concatenated row ranks for each (run, feature) pair."""
        columns = self._columns.column.take(features)
        n_columns = self._cells.shape[1]
        if len(runs) == 1:
            return self._cells[self._rows(runs), columns[0]]
        return self._cells.take(
            _expand_runs(
                self._starts.take(runs) * n_columns + columns,
                self._lengths.take(runs),
                n_columns,
            )
        )

    def _by_value(
        self, runs: np.ndarray, features: np.ndarray, noise: np.ndarray
    ) -> tuple:
        """Find the best split's gain and boundary ranks per (run, feature) pair, using one histogram bin per value."""
        rows = self._rows(runs)
        bin_offsets = _starts(self._columns.n_values.take(features))
        bins = bin_offsets.repeat(self._lengths.take(runs))
        bins += self._ranks(runs, features)
        sums, sizes = (
            np.bincount(bins, stats[rows]) for stats in (self._centred, self._weights)
        )
        nonempty_bins = np.flatnonzero(sizes > 0)
        stats = np.empty(len(nonempty_bins), complex)
        starts = nonempty_bins.searchsorted(bin_offsets)
        stats.real, stats.imag = sums.take(nonempty_bins), sizes.take(nonempty_bins)
        gains, splits = self._best_after(
            runs, stats, np.diff(starts, append=len(nonempty_bins)), noise
        )
        return (
            gains,
            nonempty_bins.take(splits) - bin_offsets,
            nonempty_bins.take(splits + 1, mode="clip") - bin_offsets,
        )

    def _by_sort(
        self, runs: np.ndarray, features: np.ndarray, noise: np.ndarray
    ) -> tuple:
        """Sort-based equivalent of ``_by_value``. Each sort key packs a cell's run, rank and offset within the run."""
        ranks = self._ranks(runs, features)
        starts = self._starts.take(runs)
        lengths = self._lengths.take(runs)
        offset_bits, rank_bits = (
            int(sizes.max() - 1).bit_length()
            for sizes in (lengths, self._columns.n_values)
        )
        dtype = np.int32 if len(runs) << offset_bits + rank_bits < 2**31 else np.int64
        keys = np.left_shift(ranks, offset_bits, dtype=dtype, casting="unsafe")
        keys += (
            ((np.arange(len(runs)) << offset_bits + rank_bits) - _starts(lengths))
            .astype(dtype)
            .repeat(lengths)
        )
        keys += np.arange(len(keys), dtype=dtype)
        keys.sort()
        rows = starts.repeat(lengths)
        rows += keys & (1 << offset_bits) - 1
        keys >>= offset_bits
        gains, splits = self._best_after(
            runs, self._amounts.take(rows), lengths, noise, keys[1:] == keys[:-1]
        )
        return gains, *(
            keys.take(idx, mode="clip") & (1 << rank_bits) - 1
            for idx in (splits, splits + 1)
        )

    def _best_after(
        self, runs, stats, lengths, noise, equals_next: np.ndarray | None = None
    ) -> tuple:
        """Scan rank-ordered ``stats`` and return each run's best gain and the last index left of that split."""
        ends = np.cumsum(lengths)
        np.cumsum(stats, out=stats)
        # Subtract the weights of earlier runs, along with the rounding error left in their centred sums.
        stats[ends[0] :] -= stats.take(ends[:-1] - 1).repeat(lengths[1:])
        gains = _compute_split_gains(
            stats.real,
            stats.imag,
            self._sizes.take(runs).repeat(lengths),
            self._min_leaf,
        )
        if equals_next is not None:
            np.putmask(gains[:-1], equals_next, -1)
        best_gain = np.maximum.reduceat(gains, ends - lengths)
        min_gain = np.where(
            best_gain < 0, np.inf, np.maximum(tie_threshold(best_gain, noise), 0)
        )
        ties = np.append(
            np.flatnonzero(gains >= min_gain.repeat(lengths)), len(gains) - 1
        )
        splits = ties.take(ties.searchsorted(ends - lengths))
        return np.where(best_gain < 0, -1, gains.take(splits)), splits

    def goes_right(
        self, features: np.ndarray, max_left_ranks: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the rows whose split feature is a set indicator or ranks above ``max_left_ranks``."""
        cells = self._cells
        lengths = self._lengths
        codes = self._columns.code.take(features)
        indices = self._columns.column.take(features).repeat(lengths)
        indices += np.arange(0, cells.size, cells.shape[1])
        values = cells.take(indices)
        low = np.where(codes, codes - 1, max_left_ranks)
        high = np.where(codes, codes, np.iinfo(values.dtype).max)
        return (values > low.astype(values.dtype).repeat(lengths)) & (
            values <= high.astype(values.dtype).repeat(lengths)
        )


def grow_in_runs(
    builder: TreeBuilder,
    columns: RankedColumns,
    rows: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    threshold_fn: Callable,
) -> Tree:
    """Grow a subtree on ``rows`` with targets ``y``. All ``weights`` must be positive integers.

    ``threshold_fn(features, boundary_ranks)`` returns the split thresholds. The runs of all left children precede
    those of the right children, so ``nodes`` maps each run to its node.
    """
    criterion = builder.rules.criterion
    cells = columns.cells
    nodes = np.zeros(1, np.intp)
    lengths = np.array([len(rows)])
    while builder.n_nodes:
        starts, totals, search_mask = (
            _starts(lengths),
            np.empty((2, len(nodes))),
            np.empty(len(nodes), bool),
        )
        totals[:, nodes] = [
            np.add.reduceat(stats, starts) for stats in criterion.amounts(y, weights)[0]
        ]
        search_mask[nodes] = np.logical_or.reduceat(
            y != y.take(starts).repeat(lengths), starts
        )
        search_mask &= builder.worth_searching(criterion.size(totals))
        if search_mask.any():
            if not (is_active := search_mask.take(nodes)).all():
                active_rows = np.flatnonzero(is_active.repeat(lengths))
                nodes = nodes[is_active]
                lengths = lengths[is_active]
                rows, y, weights = (
                    rows.take(active_rows),
                    y.take(active_rows),
                    weights.take(active_rows),
                )
            cells = cells.take(rows, axis=0)
            level = _Level(
                builder.rules,
                columns,
                cells,
                y,
                weights,
                lengths,
                totals.take(nodes, axis=1),
            )
            max_left_ranks = _propose_splits(
                builder, level, nodes, criterion.noise(totals), threshold_fn
            )
            rows, nodes, lengths = _partition_child_runs(
                builder,
                nodes,
                lengths,
                level.goes_right(builder.feature[nodes], max_left_ranks),
            )
            y, weights = y.take(rows), weights.take(rows)
        builder.close_level(criterion.value(totals))
    return builder.tree()


def _propose_splits(
    builder: TreeBuilder,
    level: _Level,
    nodes: np.ndarray,
    noise: np.ndarray,
    threshold_fn: Callable,
):
    """Submit each node's best split to ``builder`` and return the highest rank left of the split for each run."""
    node_to_run = np.full(builder.n_nodes, -1)
    max_left_ranks = np.zeros(len(nodes), np.intp)
    node_to_run[nodes] = np.arange(len(nodes))
    for round_nodes, features in builder.turns(
        node_to_run >= 0, lambda retry_nodes: level.varying(node_to_run[retry_nodes])
    ):
        gains, best_features, boundary_ranks = level.best_cuts(
            node_to_run[round_nodes], features, noise[round_nodes]
        )
        max_left_ranks[node_to_run[round_nodes]] = boundary_ranks[0]
        builder.offer(
            round_nodes,
            gains,
            best_features,
            threshold_fn(best_features, boundary_ranks),
            noise[round_nodes],
        )
    return max_left_ranks


def _partition_child_runs(
    builder: TreeBuilder, nodes: np.ndarray, lengths: np.ndarray, goes_right: np.ndarray
) -> tuple:
    """Return the rows, nodes and lengths of the next level's runs."""
    is_split = builder.is_split.take(nodes)
    n_right = np.add.reduceat(goes_right, _starts(lengths), dtype=np.intp)
    in_split_node = is_split.repeat(lengths)
    left_children = 2 * np.cumsum(builder.is_split).take(nodes[is_split]) - 2
    rows = np.concatenate(
        [np.flatnonzero(in_split_node & side) for side in (~goes_right, goes_right)]
    )
    return (
        rows,
        np.append(left_children, left_children + 1),
        np.append((lengths - n_right)[is_split], n_right[is_split]),
    )
