import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from numpy.testing import assert_allclose
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from fitloom.errors import InputError
from fitloom.functions.arrays import pack_arrays
from fitloom.models import blocks
from fitloom.models.base import Sample, TrainingSet, fit_all
from fitloom.models.logistic import LogisticRegression
from fitloom.models.passes import run_fit
from fitloom.models.trees import forest as forest_module
from fitloom.models.trees import groves, spread, thresholds
from fitloom.models.trees.criteria import Entropy, Gini, Poisson, SquaredError
from fitloom.models.trees.forest import DecisionTree, RandomForest
from fitloom.models.trees.growth import Amounts, Rules
from fitloom.models.trees.tree import CODES, Shape
from fitloom.plans.tree_rules import extract_tree_rules
from fitloom.stages import Fitted
from tests import brute_force as brute
from tests.brute_force import column

RNG = np.random.default_rng(0)
X = RNG.integers(12, size=(600, 3)).astype(float)
REGRESSION_TARGET = (
    X[:, 0] * (X[:, 1] > 5) + np.sin(X[:, 2]) + RNG.normal(size=600) / 3 + 3
)
MULTICLASS_TARGET = np.digitize(REGRESSION_TARGET, [3.2, 7])
BINARY_TARGET = (REGRESSION_TARGET + RNG.normal(size=600) > 4) * 1


@pytest.fixture
def training(frame, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_SHARD_CELLS", 1200)
    monkeypatch.setattr(blocks, "MIN_TASK_CELLS", 100)

    def build_training_set(y, x=X):
        df = frame(x[: len(y)], y=y, fold=np.arange(len(y)) % 2)
        return TrainingSet(
            df,
            df.columns[1:-2],
            "y",
            classify=np.asarray(y).dtype.kind == "i",
            n_folds=2,
        )

    return build_training_set


def best_first_leaves(
    purity, max_leaves: int, max_depth: int, min_leaf: int = 1, min_split: int = 2, x=X
) -> list:
    """Grow a tree best-first, trying every split of every leaf at each step, and return each leaf's row mask."""
    splits = [
        values <= threshold for values in x.T for threshold in np.unique(values)[:-1]
    ]
    leaves = [(np.ones(len(x), bool), 0)]
    while len(leaves) < max_leaves:
        candidates = [
            (
                purity(left) + purity(right) - purity(mask),
                leaf_index,
                [(left, depth + 1), (right, depth + 1)],
            )
            for leaf_index, (mask, depth) in enumerate(leaves)
            for left, right in (
                (mask & goes_left, mask & ~goes_left) for goes_left in splits
            )
            if depth < max_depth
            and mask.sum() >= min_split
            and min(left.sum(), right.sum()) >= min_leaf
        ]
        gain, leaf_index, children = max(
            candidates, key=lambda candidate: candidate[0], default=(0, 0, [])
        )
        if gain < 1e-9:
            break
        leaves[leaf_index : leaf_index + 1] = children
    return [mask for mask, _ in leaves]


@pytest.mark.parametrize(
    ("criterion", "purity"),
    [
        ("squared_error", lambda y: -y.var() * len(y)),
        ("poisson", lambda y: y.sum() * np.log(y.mean())),
    ],
)
def test_regression_tree_matches_exhaustive_best_first_search(
    training, criterion, purity
):
    tree = DecisionTree(
        criterion=criterion, max_leaves=14, max_depth=4, min_leaf=12, min_split=40
    ).fit(training(REGRESSION_TARGET))
    leaves = best_first_leaves(
        lambda mask: purity(REGRESSION_TARGET[mask]), 14, 4, 12, 40
    )
    assert_allclose(
        tree.predict(X), sum(mask * REGRESSION_TARGET[mask].mean() for mask in leaves)
    )


@pytest.mark.parametrize(
    ("criterion", "term"),
    [("gini", lambda proportion: proportion), ("entropy", np.log)],
)
def test_multiclass_tree_matches_exhaustive_best_first_search(
    training, criterion, term
):
    def purity(mask):
        counts = np.unique(MULTICLASS_TARGET[mask], return_counts=True)[1]
        return counts @ term(counts / mask.sum())

    tree = DecisionTree(criterion=criterion, max_leaves=9).fit(
        training(MULTICLASS_TARGET)
    )
    expected = sum(
        np.outer(mask, np.eye(3)[MULTICLASS_TARGET[mask]].mean(axis=0))
        for mask in best_first_leaves(purity, 9, 99)
    )
    assert_allclose(tree.predict(X), expected)


@pytest.mark.parametrize("branch_rows", [1, 100, 10_000])
def test_top_tree_with_subtrees_matches_exhaustive_search(training, branch_rows):
    tree = DecisionTree(max_depth=5, min_leaf=6, branch_rows=branch_rows).fit(
        training(REGRESSION_TARGET)
    )
    leaves = best_first_leaves(
        lambda mask: -REGRESSION_TARGET[mask].var() * mask.sum(), 32, 5, 6
    )
    assert_allclose(
        tree.predict(X), sum(mask * REGRESSION_TARGET[mask].mean() for mask in leaves)
    )


def get_tree_splits(model) -> list[dict]:
    return [
        dict(zip(tree.paths(), zip(tree.feature.tolist(), tree.threshold.tolist())))
        for tree in model.trees
    ]


@pytest.fixture
def passes(monkeypatch):
    """Record the number of requests in each pass over the cached rows."""
    counts, total_each = [], blocks.Blocks.total_each
    monkeypatch.setattr(
        blocks.Blocks,
        "total_each",
        lambda *args: counts.append(len(args[1])) or total_each(*args),
    )
    return counts


@pytest.fixture
def shuffled_bytes(monkeypatch):
    """Record the bytes of row data shuffled to subtree groups for each batch of trees."""
    sizes, original_emit = [], blocks.Blocks.emit

    def spy_emit(*args):
        sizes.append(original_emit(*args).agg(F.sum(length("rows"))).first()[0])
        return original_emit(*args)

    monkeypatch.setattr(blocks.Blocks, "emit", spy_emit)
    return sizes


@given(
    st.sampled_from([Gini(), Entropy(), SquaredError(), Poisson()]),
    st.lists(st.tuples(st.integers(0, 2), st.integers(1, 3)), min_size=2, max_size=25),
    st.data(),
)
def test_split_gain_within_range_never_exceeds_upper_bound(criterion, rows, data):
    y, weights = np.array(rows).T
    n_stats = 3 if isinstance(criterion, (Gini, Entropy)) else 2
    row_stats = Amounts(*criterion.amounts(y, weights * 1.0)).sums_by(
        np.arange(len(y)), len(y), n_stats
    )
    left = np.hstack([np.zeros((n_stats, 1)), row_stats.cumsum(axis=1)])
    right = left[:, -1:] - left
    start = data.draw(st.integers(0, len(y) - 2))
    stop = data.draw(st.integers(start + 2, len(y)))
    max_purity = (weights * criterion.row_purity(y))[start:stop].sum(keepdims=True)
    upper_bound = criterion.ceiling(
        left[:, [start]],
        left[:, [stop]] - left[:, [start]],
        right[:, [stop]],
        max_purity,
    )
    gains = criterion.gain(left, right, criterion.size(left), criterion.size(right))
    assert gains[start + 1 : stop].max() <= upper_bound[0] + 1e-9


@pytest.mark.parametrize(
    ("y", "criteria"),
    [
        (MULTICLASS_TARGET, ["gini", "entropy"]),
        (REGRESSION_TARGET, ["squared_error", "poisson"]),
    ],
)
def test_distributed_and_local_splits_match_on_continuous_features(
    training, monkeypatch, y, criteria
):
    for limit, value in {
        "MAX_REQUEST_BYTES": 20_000,
        "FEW_CELLS": 300,
        "FEW_ROWS": 40,
        "PARTS_PER_RANGE": 8,
    }.items():
        monkeypatch.setattr(thresholds, limit, value)
    noise = np.random.default_rng(3).normal(size=(600, 4))
    x = np.column_stack(
        [X + noise[:, :3], np.exp(9 * noise[:, 3]), X[:, 0] + noise[:, 0]]
    )
    configs = [
        RandomForest(2, criteria[0], max_depth=6, max_features=2),
        DecisionTree(1, criteria[1], 5, 12, min_leaf=3),
    ]
    learners = [
        replace(config, branch_rows=size, n_bins=8)
        for config in configs
        for size in (1, 150, 10_000)
    ]
    splits = [
        get_tree_splits(model)
        for (model,) in fit_all(learners, training(y, x), [Sample()])
    ]
    assert (
        splits[0] == splits[1] == splits[2]
        and splits[3] == splits[4] == splits[5]
        and len(splits[3][0]) == 23
    )


def test_large_node_split_search_aggregates_few_ranges_in_few_passes(
    frame, passes, monkeypatch
):
    rng = np.random.default_rng(4)
    range_counts = []
    original_finish = thresholds._SplitSearch.finish
    x = rng.normal(size=(100_000, 2))
    y = rng.normal(size=100_000)

    def spy_finish(search, total):
        range_counts.append(len(total[0].key))
        return original_finish(search, total)

    monkeypatch.setattr(thresholds._SplitSearch, "finish", spy_finish)
    stump = DecisionTree(max_leaves=2, branch_rows=1).fit(
        TrainingSet(frame(x, y=y), "x0,x1", "y", classify=False)
    )
    assert get_tree_splits(stump)[0][""] == brute.best_first_rules(x, y, 2, 1)["T"]
    assert len(passes) <= 5 and sum(range_counts) < x.size / 10


def test_later_passes_skip_pruned_features(monkeypatch):
    x = np.random.default_rng(7).random((5000, 6))
    read_counts = []
    by_part = thresholds._SplitSearch._by_part
    block = blocks.Block(
        np.arange(5000, dtype=np.uint64),
        x,
        x[:, 2],
        np.zeros(5000),
        {CODES: np.uint8(x * 64)},
    )
    tree_spec = thresholds.TreeSpec(
        Rules(SquaredError(), 2, 6, (Shape(1, 2),)), Sample(), 0, False, 1, 64
    )
    monkeypatch.setattr(
        thresholds._SplitSearch,
        "_by_part",
        lambda *args: read_counts.append(len(args[1])) or by_part(*args),
    )

    def run_pass(requests):
        read_counts.clear()
        return [request.finish(request.measure(block)) for request in requests]

    stump, _ = run_fit(thresholds.grow_top_tree(tree_spec, 5000), run_pass)
    assert (stump.feature[0], stump.threshold[0]) == brute.best_first_rules(
        x, x[:, 2], 2, 1
    )["T"]
    assert read_counts == [5000]


def test_hundred_tree_forest_shuffles_less_than_twice_the_input_size(
    frame, shuffled_bytes, monkeypatch
):
    monkeypatch.setattr(groves, "parallelism", lambda _: 4)
    x = np.random.default_rng(5).normal(size=(3000, 8)).round(2)
    df = frame(x, y=(x.sum(axis=1) > 0) * 1)
    RandomForest(100).fit(TrainingSet(df, df.columns[1:-1], "y", classify=True))
    assert sum(shuffled_bytes) < 2 * x.nbytes


def test_leaf_limited_forest_skips_distributed_passes_when_table_fits_in_one_task(
    training, passes, monkeypatch
):
    learner = RandomForest(32, max_leaves=3, max_features=2, branch_rows=300)
    local_splits = get_tree_splits(learner.fit(training(REGRESSION_TARGET)))
    assert not passes
    monkeypatch.setattr(groves, "MAX_WHOLE_TABLE_CELLS", 0)
    assert (
        get_tree_splits(learner.fit(training(REGRESSION_TARGET))) == local_splits
        and passes
    )


def test_assemble_block_avoids_extra_copy_of_feature_matrix():
    x = np.random.default_rng(6).normal(size=(20_000, 30))
    row_hashes = np.arange(20_000, dtype=np.uint64)[::-1]
    chunks = np.split(np.arange(20_000), 20)
    payloads = [
        pack_arrays(
            row_hashes[indices], x[indices].T.copy(), x[indices, 0], indices % 2
        )
        for indices in chunks
    ]
    tracemalloc.start()
    block = groves._assemble_block(payloads)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        (block.x == x[::-1]).all()
        and (block.y == x[::-1, 0]).all()
        and peak < 1.6 * x.nbytes
    )


def test_trees_with_shared_top_tree_shuffle_rows_once(
    training, shuffled_bytes, monkeypatch
):
    monkeypatch.setattr(groves, "MAX_GROVE_CELLS", 1000)
    forest = RandomForest(30, trees_per_crown=30).fit(training(MULTICLASS_TARGET[:500]))
    assert (
        sum(shuffled_bytes) < 2 * X.nbytes
        and len({len(tree.left) for tree in forest.trees}) > 5
    )
    assert (
        forest.predict(X[500:]).argmax(axis=1) == MULTICLASS_TARGET[500:]
    ).mean() > 0.75


def test_independent_trees_shuffle_rows_in_bounded_batches(
    training, shuffled_bytes, monkeypatch
):
    learner = RandomForest(10)
    unbatched_model = learner.fit(training(MULTICLASS_TARGET))
    monkeypatch.setattr(groves, "MAX_GROVE_CELLS", 750)
    monkeypatch.setattr(groves, "MIN_SHIPPED_GROVES_PER_CORE", 0)
    shuffled_bytes.clear()
    batched_model = learner.fit(training(MULTICLASS_TARGET))
    assert (
        len(shuffled_bytes) > 2
        and max(shuffled_bytes) < groves.MAX_SHUFFLE_COPIES * X.nbytes
    )
    assert_allclose(batched_model.predict(X + 0.25), unbatched_model.predict(X + 0.25))


def test_scoring_in_shuffle_batches_preserves_predictions(training, frame, monkeypatch):
    learner = RandomForest(6, min_leaf=3)
    expected = learner.fit(training(REGRESSION_TARGET)).predict(X + 0.25)
    monkeypatch.setattr(groves, "MAX_GROVE_CELLS", 750)
    monkeypatch.setattr(forest_module, "MAX_COLLECTED_BRANCH_BYTES", 0)
    forest = learner.fit(training(REGRESSION_TARGET))
    df = frame(X + 0.25)
    monkeypatch.setattr(groves, "MIN_SHIPPED_GROVES_PER_CORE", 0)
    group_ids = {
        group_id
        for top_tree in forest.crowns
        for group_id in top_tree.groves
        if group_id >= 0
    }
    assert (
        len(list(groves.plan_shuffle_batches(df.sparkSession, group_ids, *X.shape))) > 1
    )
    assert_allclose(
        forest.transform(df).orderBy("row_id").toPandas()["prediction"], expected
    )


def test_classification_tree_rules_report_majority_class(training, frame):
    x = np.array([[1.0], [2], [4], [8]])
    y = [5, 5, 7, 5]
    tree = DecisionTree().fit(training(y[:3], x))
    df = frame(x, actual=y, is_test=[False, False, False, True])
    assert sorted(
        extract_tree_rules(tree, df.withColumn("leaf_id", tree.leaf_id(df))).collect()
    ) == [
        ("T", "x0", 3.0, 3, 1, 5, 0.0),
        ("TL", None, None, 2, 0, 5, None),
        ("TR", None, None, 1, 1, 7, 1.0),
    ]


def test_unconstrained_tree_has_impure_leaves_only_for_identical_feature_rows(training):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 3))[rng.integers(400, size=600)]
    y = rng.integers(3, size=600)
    is_equal = (x[:, None] == x).all(axis=2)
    tree = DecisionTree(n_bins=2, branch_rows=20, max_features=1)
    assert_allclose(
        tree.fit(training(y, x)).predict(x),
        is_equal @ np.eye(3)[y] / is_equal.sum(axis=1, keepdims=True),
    )
    assert_allclose(
        tree.fit(training(y / 7, x)).predict(x),
        is_equal @ y / 7 / is_equal.sum(axis=1),
        atol=1e-12,
    )


def test_classification_tree_learns_xor_despite_zero_gain_first_split(training):
    xor_inputs = np.array([[0.0, 0], [0, 1], [1, 0], [1, 1]])
    assert DecisionTree().fit(training([0, 1, 1, 0], xor_inputs)).predict(xor_inputs)[
        :, 1
    ].tolist() == [0, 1, 1, 0]


@pytest.mark.parametrize("branch_rows", [1, 10_000])
def test_absolute_error_tree_matches_exhaustive_search(training, branch_rows):
    y = REGRESSION_TARGET * np.where(np.arange(600) % 40, 1, 10)
    tree = DecisionTree(
        criterion="absolute_error", max_depth=3, min_leaf=5, branch_rows=branch_rows
    ).fit(training(y))
    leaves = best_first_leaves(
        lambda mask: -abs(y[mask] - np.median(y[mask])).sum(), 8, 3, 5
    )
    assert_allclose(tree.predict(X), sum(mask * np.median(y[mask]) for mask in leaves))


def test_distributed_and_local_absolute_error_splits_match_on_continuous_features(
    training,
):
    x = X + np.random.default_rng(3).normal(size=X.shape)
    y = REGRESSION_TARGET * np.where(np.arange(600) % 40, 1, 10)
    configs = [
        RandomForest(2, "absolute_error", 4, max_features=2),
        DecisionTree(1, "absolute_error", 4, 9, min_leaf=3),
    ]
    learners = [
        replace(config, branch_rows=size, n_bins=8, n_target_bins=4)
        for config in configs
        for size in (1, 150, 600)
    ]
    splits = [
        get_tree_splits(model)
        for (model,) in fit_all(learners, training(y, x), [Sample()])
    ]
    assert (
        splits[0] == splits[1] == splits[2]
        and splits[3] == splits[4] == splits[5]
        and len(splits[3][0]) == 17
    )


@pytest.mark.parametrize(
    "limits", [{"max_leaves": 9}, {"max_depth": 3, "branch_rows": 70}]
)
def test_large_leaves_predict_exact_medians(training, limits):
    (tree,) = (
        DecisionTree(criterion="absolute_error", **limits)
        .fit(training(REGRESSION_TARGET))
        .trees
    )
    leaves = tree.leaves(X)
    assert_allclose(
        tree.values(X)[:, 0],
        [np.median(REGRESSION_TARGET[leaves == leaf]) for leaf in leaves],
    )


def test_absolute_error_forest_is_more_robust_to_outliers(training):
    data = training(REGRESSION_TARGET * np.where(np.arange(600) % 20, 1, 100))
    mae_model, mse_model = (
        RandomForest(4, name, min_leaf=8).fit(data)
        for name in ("absolute_error", "squared_error")
    )
    assert (
        abs(mae_model.predict(X) - REGRESSION_TARGET).mean()
        < abs(mse_model.predict(X) - REGRESSION_TARGET).mean() / 5
    )


@pytest.mark.parametrize(
    ("y", "output"),
    [(MULTICLASS_TARGET, "probabilities"), (REGRESSION_TARGET, "prediction")],
)
def test_distributed_forest_matches_collected_forest(
    training, frame, workspace, monkeypatch, y, output
):
    learner = RandomForest(n_trees=3, branch_rows=200)
    data = training(y)
    collected_model = learner.fit(data)
    monkeypatch.setattr(forest_module, "MAX_COLLECTED_BRANCH_BYTES", 0)
    monkeypatch.setattr(groves, "MAX_WAVE_BYTES", 900)
    monkeypatch.setattr(spread, "MIN_POINTS_PER_COPY", 1)
    distributed_model = replace(
        Fitted.load(workspace.save_model(learner.fit(data))), n_rows=200
    )
    *predictions, nan_row_prediction = column(
        distributed_model.transform(frame(np.vstack([X, [np.nan, 0, 0]]))), output
    )
    assert not distributed_model.scores_batches and nan_row_prediction is None
    assert_allclose(predictions, collected_model.predict(X))
    assert_allclose(distributed_model.importances, collected_model.importances)


def test_rejects_unsupported_criterion(training):
    with pytest.raises(InputError, match="Unknown criterion"):
        DecisionTree(criterion="gini").fit(training(REGRESSION_TARGET))


def test_forest_save_and_load_preserves_predictions(training, workspace):
    forest = RandomForest(n_trees=8, max_depth=5).fit(training(MULTICLASS_TARGET[:400]))
    assert (
        forest.predict(X[400:]).argmax(axis=1) == MULTICLASS_TARGET[400:]
    ).mean() > 0.75
    assert_allclose(
        Fitted.load(workspace.save_model(forest)).predict(X), forest.predict(X)
    )
