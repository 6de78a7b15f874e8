"""Tests for the absolute-error split search in large nodes, checked against brute force on in-memory blocks."""

from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.models.blocks import Block, add
from fitloom.models.passes import run_fit
from fitloom.models.trees import deviations
from fitloom.models.trees.branches import RankedRows
from fitloom.models.trees.criteria import AbsoluteError
from fitloom.models.trees.growth import TreeBuilder, Rules
from fitloom.models.trees.tree import CODES, Bins, Shape


def stump_rules(x, y, min_leaf: int = 1, n_bins: int = 64) -> Rules:
    edges = np.unique(np.quantile(y, np.arange(1, n_bins) / n_bins))
    return Rules(
        AbsoluteError(edges, origin=y.min()),
        2,
        x.shape[1],
        (Shape(1, 2),),
        min_leaf,
        needs_gain=False,
    )


def run_split_search(
    x, y, weights, min_leaf: int = 1, n_bins: int = 64
) -> tuple[tuple | None, list[list[int]]]:
    """Return the best root split and the cell count of each grid in each pass.

    The split is (feature, threshold, gain, left row count), or None if there is no valid split.
    """
    rules = stump_rules(x, y, min_leaf, n_bins)
    cell_counts = []
    bins = Bins(
        [
            np.unique(np.quantile(values, np.arange(1, n_bins) / n_bins))
            for values in x.T
        ]
    )
    partitions = np.array_split(np.arange(len(y)), 3)
    blocks = [
        Block(rows, x[rows], y[rows], rows, {CODES: bins.codes(x[rows])})
        for rows in partitions
    ]

    def run_pass(requests):
        cell_counts.append(
            [grid.n_cells for request in requests for grid in request.grids]
        )
        return [
            request.finish(reduce(add, map(request.measure, blocks)))
            for request in requests
        ]

    root = TreeBuilder(rules).frontier(np.array([0]))
    features = np.arange(x.shape[1])[None]
    result = run_fit(
        deviations.find_absolute_error_splits(
            rules, lambda block: weights[block.bits], root, features
        ),
        run_pass,
    )
    if result is None:
        return None, cell_counts
    _, left_stats, (gain, feature, threshold, _) = result
    return (feature[0], threshold[0], gain[0], left_stats[0, 0]), cell_counts


def find_first_best_split(x, y, min_leaf: int) -> tuple | None:
    def cost(values):
        return np.abs(values - np.median(values)).sum()

    splits = []
    for feature, values in enumerate(x.T):
        distinct = np.unique(values)
        for threshold in (distinct[:-1] + distinct[1:]) / 2:
            left = values <= threshold
            if min(left.sum(), (~left).sum()) >= min_leaf and y.min() < y.max():
                splits.append(
                    (
                        feature,
                        threshold,
                        cost(y) - cost(y[left]) - cost(y[~left]),
                        left.sum(),
                    )
                )
    return max(splits, key=lambda split: split[2], default=None)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(*[st.integers(-30, 30)] * 3, st.integers(0, 3)),
        min_size=3,
        max_size=50,
    ),
    st.integers(1, 6),
    st.sampled_from([2, 5, 64]),
)
def test_selects_first_best_split_for_weighted_rows_with_ties(rows, min_leaf, n_bins):
    *features, y, weights = np.array(rows).T
    x, y = np.column_stack(features) * 1.0, y**3.0
    expected = find_first_best_split(
        x.repeat(weights, axis=0), y.repeat(weights), min_leaf
    )
    assert run_split_search(x, y, weights, min_leaf, n_bins)[0] == (
        expected and pytest.approx(expected, abs=1e-6)
    )


TARGETS = {
    "step": lambda x, noise: (x > 0.3) + noise,
    "noise": lambda x, noise: noise,
    "heavy tail": lambda x, noise: np.exp(x + 4 * noise),
    "grades": lambda x, noise: np.round(x / 2 + noise),
    "no gain": lambda x, noise: np.round(noise / 6),
}


@pytest.mark.parametrize("kind", TARGETS)
def test_large_node_search_matches_local_search_in_few_passes(kind):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(60_000, 2))
    y = TARGETS[kind](x[:, 1], rng.normal(size=len(x)))
    weights = np.ones(len(x))
    (feature, threshold, gain, _), cell_counts = run_split_search(
        x, y, weights, min_leaf=5
    )
    stump = RankedRows(x, y).grow(
        TreeBuilder(stump_rules(x, y, min_leaf=5)), np.arange(len(x)), weights
    )
    assert (feature, threshold) == (stump.feature[0], stump.threshold[0])
    assert gain == pytest.approx(stump.gain[0], rel=1e-6, abs=1e-6)
    assert len(cell_counts) <= 8 and max(map(max, cell_counts)) <= deviations.MAX_CELLS


def test_oversized_grids_are_halved_without_changing_best_split(monkeypatch):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3000, 2))
    y = rng.normal(size=3000)
    weights = rng.poisson(size=3000)
    baseline, baseline_cell_counts = run_split_search(x, y, weights)
    for limit, value in {
        "USUAL_CELLS": 50,
        "MAX_CELLS": 200,
        "USUAL_RANGES": 8,
        "MAX_REQUEST_BYTES": 5000,
    }.items():
        monkeypatch.setattr(deviations, limit, value)
    actual, cell_counts = run_split_search(x, y, weights)
    assert actual == pytest.approx(baseline) and len(cell_counts[1]) > len(
        baseline_cell_counts[1]
    )


@pytest.mark.parametrize(
    ("x", "y"), [([1, 2, 3, 4], [5, 5, 5, 5]), ([1, 1, 1, 1], [1, 2, 3, 4])]
)
def test_constant_target_or_feature_has_no_split(x, y):
    assert (
        run_split_search(np.array(x, float)[:, None], np.array(y, float), np.ones(4))[0]
        is None
    )
