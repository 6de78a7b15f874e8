"""Tests for growing squared-error subtrees from rows stored in one contiguous run per node."""

from dataclasses import dataclass, replace

import numpy as np
import pytest
from numpy.testing import assert_allclose

from fitloom.models.base import Sample, TrainingSet
from fitloom.models.trees import branches, forest, groves, runs
from fitloom.models.trees.branches import RankedRows
from fitloom.models.trees.criteria import Poisson, SquaredError
from fitloom.models.trees.growth import TreeBuilder, Rules
from fitloom.models.trees.tree import Shape

RNG = np.random.default_rng(0)
ONE_HOT_FEATURES = np.eye(5)[RNG.integers(5, size=900)]
OTHER_FEATURES = (
    RNG.normal(size=900),
    RNG.integers(4, size=900),
    RNG.integers(60, size=900),
    RNG.random(900) < 0.5,
    [7] * 900,
)
# Sample with replacement so that some duplicate feature rows have different targets.
X = np.column_stack([ONE_HOT_FEATURES, *OTHER_FEATURES])[RNG.integers(900, size=1200)]
Y = (3 * X[:, 1] + X[:, 5] * X[:, 6] + RNG.normal(size=len(X))).round(1) + 1e6
WEIGHTS = RNG.poisson(1, len(X))
RULES = Rules(
    SquaredError(origin=Y.min()),
    2,
    X.shape[1],
    (Shape.of(None, None),),
    needs_gain=False,
)


@dataclass(frozen=True)
class HistogramSquaredError(Poisson):
    """Squared-error criterion that subclasses Poisson to force the generic histogram split search."""

    rounding, purity, gain = (
        SquaredError.rounding,
        SquaredError.purity,
        SquaredError.gain,
    )


def grow_tree(rules: Rules, x: np.ndarray = X):
    row_indices = np.flatnonzero(WEIGHTS)
    return RankedRows(x, Y).grow(
        TreeBuilder(rules, np.uint64(3)), row_indices, WEIGHTS[row_indices]
    )


@pytest.mark.parametrize("cells_at_once", [50, runs.CELLS_AT_ONCE])
@pytest.mark.parametrize("features", [range(10), range(5), [5, 6, 7], [9]])
@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"max_features": 1},
        {"max_features": 3, "min_leaf": 10},
        {"min_split": 9, "min_leaf": 2, "shapes": (Shape.of(6, None),)},
        {"max_features": 4, "needs_gain": True, "shapes": (Shape.of(None, 30),)},
    ],
)
def test_run_based_split_search_matches_histogram_search(
    monkeypatch, limits, features, cells_at_once
):
    monkeypatch.setattr(runs, "CELLS_AT_ONCE", cells_at_once)
    rules = replace(RULES, n_features=len(features), **limits)
    x = X[:, features]
    actual = grow_tree(rules, x)
    expected = grow_tree(
        replace(rules, criterion=HistogramSquaredError(origin=Y.min())), x
    )
    for attr in ("left", "feature", "threshold"):
        assert getattr(actual, attr).tolist() == getattr(expected, attr).tolist()
    assert_allclose(actual.value, expected.value, rtol=1e-14)
    assert_allclose(actual.gain, expected.gain, rtol=1e-7, atol=1e-12)


def test_squared_error_skips_sparse_histogram_indexing(monkeypatch):
    calls, original = [], branches.numbered
    monkeypatch.setattr(
        branches, "numbered", lambda *args: calls.append(args) or original(*args)
    )
    assert len(grow_tree(RULES).left) > 500 and not calls


def test_mutually_exclusive_indicators_are_bundled_into_one_column():
    columns = runs.RankedColumns(
        np.column_stack([ONE_HOT_FEATURES, ONE_HOT_FEATURES[::-1]]).astype(np.uint8),
        np.full(10, 2),
    )
    assert columns.column.tolist() == [0] * 5 + [1] * 5
    assert (
        columns.cells.tolist()
        == np.column_stack(
            [ONE_HOT_FEATURES.argmax(1) + 1, ONE_HOT_FEATURES[::-1].argmax(1) + 6]
        ).tolist()
    )


def test_trees_in_each_fold_share_few_subtree_groups(frame, monkeypatch):
    monkeypatch.setattr(groves, "parallelism", lambda _: 8)
    monkeypatch.setattr(forest, "MAX_COLLECTED_BRANCH_BYTES", 0)
    data = TrainingSet(
        frame(X[:90, 5:8], y=Y[:90], fold=np.arange(90) % 3),
        "x0,x1,x2",
        "y",
        False,
        n_folds=3,
    )
    for model in forest.RandomForest(24).fit_many(data, [*data.fold_samples, Sample()]):
        assert len({int(top_tree.groves[0]) for top_tree in model.crowns}) <= 4
