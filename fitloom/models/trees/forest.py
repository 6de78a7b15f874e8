"""Decision trees and random forests for classification and regression."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from fitloom.cluster import parallelism
from fitloom.errors import InputError, require_choice
from fitloom.functions.arrays import apply_matrix_udf, assemble_vector
from fitloom.functions.expressions import any_of
from fitloom.models.base import Learner, Predictor, Sample, TrainingSet
from fitloom.models.trees import criteria, groves
from fitloom.models.trees.groves import TopTree, grow_trees
from fitloom.models.trees.growth import Rules
from fitloom.models.trees.spread import DistributedForestModel
from fitloom.models.trees.thresholds import TreeSpec
from fitloom.models.trees.tree import Bins, Shape, Tree

# A learner's subtrees are collected to the driver up to this total size; above it they stay in a DataFrame.
MAX_COLLECTED_BRANCH_BYTES = 32 * 2**20
TREES_PER_BRANCH_ROWS = 16
# Approximate number of copies of each row's statistics that the in-task split search holds in memory.
SEARCH_COPIES = 8


@dataclass(eq=False)
class ForestModel(Predictor):
    """Model that averages the class probabilities or regression values of one or more trees.

    ``importances`` holds each feature's fraction of the total decrease in impurity.
    """

    trees: list[Tree]
    importances: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        x = np.ascontiguousarray(x)
        mean = sum(tree.values(x) for tree in self.trees) / len(self.trees)
        return mean[:, 0] if self.classes is None else mean

    def leaf_id(self, df: DataFrame) -> Column:
        """Return each row's leaf ID in the first tree."""
        return apply_matrix_udf(
            self.trees[0].leaves, assemble_vector(df, self.features), "bigint"
        )


Forest = ForestModel | DistributedForestModel


def collect_trees(
    crowns: Sequence[TopTree], subtrees_df: DataFrame | None, id_ranges: Sequence[range]
) -> dict[int, Tree]:
    """Collect the subtrees of the trees in ``id_ranges`` and attach them to their top trees.

    The caller must check that they are small enough to collect.
    """
    by_tree = defaultdict(dict)
    if subtrees_df is not None and id_ranges:
        selected_df = subtrees_df.filter(
            any_of(col("tree").between(ids[0], ids[-1]) for ids in id_ranges)
        )
        for row in selected_df.select("tree", "node", "nodes").toArrow().to_pylist():
            by_tree[row["tree"]][row["node"]] = Tree.from_bytes(row["nodes"])
    return {
        tree_id: crowns[tree_id].tree.grafted(by_tree[tree_id])
        for ids in id_ranges
        for tree_id in ids
    }


def _collect_sizes_and_gains(
    data: TrainingSet, crowns: Sequence[TopTree], subtrees_df: DataFrame | None
) -> tuple:
    """Return each tree's total subtree size in bytes and its total split gain per feature."""
    n_bytes = np.zeros(len(crowns), np.int64)
    gains = np.array(
        [
            np.bincount(top_tree.tree.feature, top_tree.tree.gain, data.width)
            for top_tree in crowns
        ]
    )
    if subtrees_df is not None:
        gain_sums = array(*(F.sum(col("gains")[i]) for i in range(data.width)))
        for tree_id, size, subtree_gains in (
            subtrees_df.groupBy("tree").agg(F.sum("n_bytes"), gain_sums).collect()
        ):
            n_bytes[tree_id] = size
            gains[tree_id] += subtree_gains
    return n_bytes, gains


@dataclass(frozen=True)
class RandomForest(Learner):
    """Ensemble of trees, each grown on its own bootstrap sample, by default until no leaf can be split.

    By default each split considers sqrt(n_features) random features for classification and all features for
    regression. Every midpoint between adjacent values in a node is a candidate threshold. With ``max_leaves``, trees
    grow best-first.

    Nodes with up to ``branch_rows`` rows are grown to completion within a task. The split search in larger nodes starts
    with ``n_bins`` feature ranges and, for ``absolute_error``, ``n_target_bins`` target bins. These settings do not
    affect the fitted trees unless ``trees_per_crown`` is above 1. In that case, that many trees share a top tree, i.e.
    the splits of all larger nodes (Gieseke and Igel, 2018), and each row is shuffled at most once per top tree,
    regardless of dataset size.

    When many trees are trained together, somewhat larger datasets also skip the distributed passes. Tasks receive the
    full dataset if it fits in a task and has at most ``branch_rows`` rows for every 16 of those trees.
    """

    n_trees: int = 100
    criterion: str | None = None
    max_depth: int | None = None
    max_leaves: int | None = None
    min_leaf: int = 1
    min_split: int = 2
    max_features: int | None = None
    bootstrap: bool = True
    n_bins: int = 64
    n_target_bins: int = 64
    branch_rows: int = 2**17
    trees_per_crown: int = 1
    seed: int = 0

    def __post_init__(self):
        limits = (
            self.n_trees,
            self.max_depth,
            self.max_leaves,
            self.min_leaf,
            self.min_split,
            self.max_features,
        )
        if any(
            limit is not None and limit < 1
            for limit in (*limits, self.branch_rows, self.trees_per_crown)
        ):
            raise InputError("Tree counts and limits must be at least 1")
        if self.max_leaves and self.trees_per_crown > 1:
            raise InputError("Trees with a limit on their leaves cannot share crowns")

    @property
    def shape(self) -> Shape:
        return Shape.of(self.max_depth, self.max_leaves)

    def _criterion(self, data: TrainingSet) -> tuple[criteria.Criterion, int]:
        """Return the split criterion (Gini or squared error by default) and the number of statistics it sums."""
        if data.classes is not None:
            name = require_choice(
                "criterion", self.criterion or "gini", criteria.CLASS_CRITERIA
            )
            return criteria.CLASS_CRITERIA[name], len(data.classes)
        name = require_choice(
            "criterion", self.criterion or "squared_error", criteria.VALUE_CRITERIA
        )
        if name == "absolute_error":
            (edges,) = Bins.learn(data, self.n_target_bins, [data.target]).edges
            return criteria.AbsoluteError(edges, origin=data.lowest_target), 2
        if name == "poisson" and data.lowest_target < 0:
            raise InputError(
                "The Poisson criterion needs a target that is not negative"
            )
        return (
            criteria.Poisson()
            if name == "poisson"
            else criteria.SquaredError(origin=data.lowest_target)
        ), 2

    def rules(self, data: TrainingSet, shapes: Sequence[Shape]) -> Rules:
        subsample_features = data.classes is not None and self.bootstrap
        return Rules(
            *self._criterion(data),
            n_features=data.width,
            shapes=tuple(shapes),
            min_leaf=self.min_leaf,
            min_split=self.min_split,
            max_features=self.max_features
            or (math.isqrt(data.width) if subsample_features else None),
            needs_gain=self.max_leaves is not None,
        )

    def seedlings(
        self, data: TrainingSet, rules: Rules, sample: Sample, total_trees: int
    ) -> list[TreeSpec]:
        """Build one spec per tree.

        ``total_trees`` is the number of trees trained together. Unless top trees are shared, each subtree is capped at
        one core's share of their combined rows.
        """
        max_subtree_rows = min(
            self.branch_rows,
            groves.MAX_GROVE_CELLS // max(data.width + 2, rules.n_sums),
        )
        if self.trees_per_crown == 1:
            max_task_rows = groves.MAX_WHOLE_TABLE_CELLS // max(
                data.width + 2, SEARCH_COPIES * rules.n_sums
            )
            if data.n_rows <= min(
                max_task_rows, self.branch_rows * (total_trees // TREES_PER_BRANCH_ROWS)
            ):
                max_subtree_rows = max(max_subtree_rows, data.n_rows)
            max_subtree_rows = min(
                max_subtree_rows,
                math.ceil(data.n_rows * total_trees / parallelism(data.spark)),
            )
        seeds = ((self.seed + 1) * 2**32 + i for i in range(self.n_trees))
        return [
            TreeSpec(rules, sample, seed, self.bootstrap, max_subtree_rows, self.n_bins)
            for seed in seeds
        ]

    def fit_many(self, data: TrainingSet, samples: Sequence[Sample]) -> list[Forest]:
        return self.fit_team([self], data, samples)[0]

    @staticmethod
    def fit_team(
        learners: Sequence["RandomForest"], data: TrainingSet, samples: Sequence[Sample]
    ) -> list[list[Forest]]:
        """Fit one forest per learner and sample, sharing data passes and subtree groups across all trees."""
        specs, top_tree_specs = [], []
        sizes = [learner.n_trees for learner in learners for _ in samples]
        for learner in learners:
            rules = learner.rules(data, [learner.shape])
            for sample in samples:
                specs += (
                    forest_specs := learner.seedlings(data, rules, sample, sum(sizes))
                )
                top_tree_specs += [
                    forest_specs[i - i % learner.trees_per_crown]
                    for i in range(len(forest_specs))
                ]
        top_trees, subtrees_df = grow_trees(data, specs, top_tree_specs)
        n_bytes, gains = _collect_sizes_and_gains(data, top_trees, subtrees_df)

        ids_by_learner = list(
            batched(
                (range(end - n, end) for n, end in zip(sizes, accumulate(sizes))),
                len(samples),
            )
        )
        learner_ranges = (
            range(id_ranges[0].start, id_ranges[-1].stop)
            for id_ranges in ids_by_learner
        )
        ranges_to_collect = [
            ids
            for ids in learner_ranges
            if n_bytes[ids].sum() <= MAX_COLLECTED_BRANCH_BYTES
        ]
        trees = collect_trees(top_trees, subtrees_df, ranges_to_collect)

        def build_model(tree_ids: range) -> Forest:
            importances = gains[tree_ids].sum(axis=0) / (gains[tree_ids].sum() or 1.0)
            if tree_ids[0] in trees:
                return ForestModel(
                    data.features,
                    data.classes,
                    [trees[tree_id] for tree_id in tree_ids],
                    importances,
                )
            forest_df = subtrees_df.withColumn("tree", col("tree") - tree_ids[0])
            forest_df = forest_df.filter(
                col("tree").between(0, len(tree_ids) - 1)
            ).drop("n_bytes", "gains")
            forest_tops = [top_trees[tree_id] for tree_id in tree_ids]
            return DistributedForestModel(
                data.features,
                data.classes,
                forest_tops,
                forest_df,
                importances,
                data.n_rows,
            )

        return [list(map(build_model, id_ranges)) for id_ranges in ids_by_learner]


@dataclass(frozen=True)
class DecisionTree(RandomForest):
    """A single tree trained on all rows and features."""

    n_trees: int = 1
    bootstrap: bool = False
