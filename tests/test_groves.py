"""Tests for routing rows to subtree groups."""

import numpy as np
import pytest

from fitloom.models.trees import growth
from fitloom.models.trees.groves import TopTree, rows_by_subtree_group
from fitloom.models.trees.tree import RoutingTable, Tree, left_child_indices

X = np.random.default_rng(0).random((40_000, 8)).round(2)


def make_balanced_top_tree(depth: int, seed: int) -> TopTree:
    """Build a balanced tree with one subtree group per leaf.

    Each level splits on a different feature near its midpoint.
    """
    rng = np.random.default_rng(seed)
    levels = np.arange(depth + 1).repeat(2 ** np.arange(depth + 1))
    is_split = levels < depth
    zeros = np.zeros(len(levels))
    features = rng.permutation(8).take(levels, mode="wrap") * is_split
    thresholds = np.where(is_split, rng.uniform(0.4, 0.6, len(levels)).round(2), np.inf)
    tree = Tree(
        features, thresholds, left_child_indices(is_split), zeros[:, None], zeros, depth
    )
    return TopTree(tree, np.cumsum(~is_split) - 1)


@pytest.mark.parametrize("min_parted_rows", [1, 3000, 10**6])
@pytest.mark.parametrize("shipment", [[5], [0, 1, 2, 40], range(64)])
def test_subtree_group_receives_each_of_its_rows_once(
    monkeypatch, shipment, min_parted_rows
):
    monkeypatch.setattr(growth, "MIN_PARTED_ROWS", min_parted_rows)
    top_trees = [
        make_balanced_top_tree(depth, seed) for seed, depth in enumerate([0, 2, 6, 6])
    ]
    assignments = np.array(
        [top_tree.groves[top_tree.tree.leaves(X)] for top_tree in top_trees]
    )
    actual = {
        group_id: rows.tolist()
        for group_id, rows in rows_by_subtree_group(top_trees, shipment, X)
    }
    assert actual == {
        group_id: np.flatnonzero((assignments == group_id).any(axis=0)).tolist()
        for group_id in shipment
    }


def test_routing_skips_subtree_groups_in_other_batches(monkeypatch):
    top_tree = make_balanced_top_tree(8, 0)
    row_counts = []
    original_descend = RoutingTable.descend
    expected = np.flatnonzero(top_tree.groves[top_tree.tree.leaves(X)] == 77)
    monkeypatch.setattr(
        RoutingTable,
        "descend",
        lambda *args: row_counts.append(len(args[2])) or original_descend(*args),
    )
    ((group_id, rows),) = rows_by_subtree_group([top_tree], [77], X)
    assert (
        group_id == 77
        and rows.tolist() == expected.tolist()
        and sum(row_counts) < len(X) / 10
    )
