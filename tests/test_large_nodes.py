"""Tests for split search in large nodes whose rows remain distributed across blocks."""

import numpy as np

from fitloom.models.base import Sample
from fitloom.models.blocks import Block
from fitloom.models.passes import run_fit
from fitloom.models.trees import thresholds
from fitloom.models.trees.branches import TABLE_ENTRIES_PER_KEY, RankedRows, numbered
from fitloom.models.trees.criteria import Gini
from fitloom.models.trees.growth import TreeBuilder, Rules
from fitloom.models.trees.tree import CODES, Shape


def test_finds_exact_split_on_random_labels_without_sorting_most_values(monkeypatch):
    rng = np.random.default_rng(0)
    n_rows = 50_000
    sort_sizes = []
    x = rng.random((n_rows, 2))
    y = rng.integers(2, size=n_rows)
    block = Block(
        np.arange(n_rows, dtype=np.uint64),
        x,
        y,
        np.zeros(n_rows),
        {CODES: np.uint8(x * 64)},
    )
    rules = Rules(Gini(), 2, 2, (Shape.of(1, None),))

    def record_sort_size(keys, n_keys):
        sort_sizes.append(keys.size * (n_keys > TABLE_ENTRIES_PER_KEY * keys.size))
        return numbered(keys, n_keys)

    monkeypatch.setattr(thresholds, "numbered", record_sort_size)
    fit = thresholds.grow_top_tree(
        thresholds.TreeSpec(rules, Sample(), 0, False, 1, 64), n_rows
    )
    stump, _ = run_fit(
        fit,
        lambda requests: [
            request.finish(request.measure(block)) for request in requests
        ],
    )
    local_stump = RankedRows(x, y).grow(
        TreeBuilder(rules), np.arange(n_rows), np.ones(n_rows)
    )
    assert (stump.feature[0], stump.threshold[0]) == (
        local_stump.feature[0],
        local_stump.threshold[0],
    )
    assert sum(sort_sizes) < x.size / 20
