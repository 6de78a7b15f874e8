"""Tests for growing subtrees from ranked rows within a single task."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from fitloom.models.trees.branches import RankedRows
from fitloom.models.trees.criteria import Gini
from fitloom.models.trees.growth import TreeBuilder, Rules
from fitloom.models.trees.tree import Shape

RNG = np.random.default_rng(0)
X = RNG.normal(size=(70_000, 6)).round(1)
Y = np.digitize(X[:, 0] + RNG.normal(size=len(X)), [-1, 1])
RULES = Rules(Gini(), 3, 6, (Shape.of(None, None),), max_features=2, needs_gain=False)


def test_rank_storage_width_depends_on_cardinality_not_row_count():
    RankedRows(X[:1], Y[:1])
    tracemalloc.start()
    ranked = RankedRows(X, Y)
    allocated_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ranked is not None and allocated_bytes < 2.5 * X.size


def test_subtree_on_row_subset_matches_standalone_tree():
    rows = np.arange(0, len(X), 100)
    weights = RNG.integers(1, 4, 700)
    subtree = RankedRows(np.asfortranarray(X), Y).grow(
        TreeBuilder(RULES), rows, weights
    )
    # Adding zero normalizes -0.0 to 0.0; both must get the same rank.
    expected = RankedRows(X[rows] + 0.0, Y[rows]).grow(
        TreeBuilder(RULES), np.arange(700), weights
    )
    assert (
        subtree.feature.tolist() == expected.feature.tolist()
        and subtree.threshold.tolist() == expected.threshold.tolist()
    )
    assert (subtree.values(X[rows]).argmax(axis=1) == Y[rows]).all()


@pytest.mark.parametrize("max_features", [4, None])
def test_bit_packed_indicators_produce_same_tree_as_histograms(max_features):
    x = (RNG.random((500, 19)) < 0.3) * 1.0
    rows = np.arange(500)
    y = (x[:, [0, 8, 18]].sum(axis=1) % 2).astype(int)
    rules = replace(RULES, n_features=19, max_features=max_features)
    # Add a third value in a row excluded from training so the indicators are treated as non-binary features.
    datasets = RankedRows(x, y), RankedRows(
        np.vstack([x, np.full(19, 2)]), np.append(y, 0)
    )
    packed, expected = (
        dataset.grow(TreeBuilder(rules), rows, np.ones(500)) for dataset in datasets
    )
    assert (
        packed.feature.tolist() == expected.feature.tolist()
        and packed.threshold.tolist() == expected.threshold.tolist()
    )
