"""Isolation forest (Liu, Ting and Zhou, 2008): rows isolated by only a few random splits are outliers."""

import math
import pickle
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fitloom.cluster import checkpoint, parallelism, ship_package
from fitloom.functions.arrays import apply_matrix_udf, to_matrix, assemble_vector
from fitloom.functions.expressions import quote, quote_all
from fitloom.models.trees.tree import Tree
from fitloom.operators.joins import lookup_join
from fitloom.operators.quantiles import exact, quantiles
from fitloom.operators.rows import sample_without_replacement
from fitloom.operators.validation import aggregate_with_validation, require_numeric
from fitloom.stages import ROW_KEY, Fitted, Step


def expected_depth(n_rows: int) -> float:
    """Return the average path length needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return float(n_rows == 2)
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows


def _grow_isolation_tree(
    x: np.ndarray, max_depth: int, rng: np.random.Generator
) -> Tree:
    """Build a tree by splitting random features at uniformly sampled thresholds. Leaf values are path lengths."""
    queue, nodes = [(x, 0)], []
    for node_id, (rows, depth) in enumerate(queue):
        splittable_features = (
            np.flatnonzero(np.ptp(rows, axis=0))
            if depth < max_depth and len(rows) > 1
            else []
        )
        if not len(splittable_features):
            nodes.append((0, np.inf, node_id, [depth + expected_depth(len(rows))], 0.0))
            continue
        feature = splittable_features[rng.integers(len(splittable_features))]
        threshold = rng.uniform(rows[:, feature].min(), rows[:, feature].max())
        nodes.append((feature, threshold, len(queue), [0.0], 0.0))
        queue += [
            (rows[rows[:, feature] <= threshold], depth + 1),
            (rows[rows[:, feature] > threshold], depth + 1),
        ]
    return Tree(*map(np.array, zip(*nodes)), depth=queue[-1][1])


@dataclass(eq=False)
class IsolationModel(Fitted):
    """Keep the rows whose anomaly score is at most ``limit``."""

    columns: list[str]
    trees: list[Tree]
    tree_rows: int
    limit: float = 1.0
    drops_rows = True

    def _scores(self, x: np.ndarray) -> np.ndarray:
        if self.tree_rows < 2:
            return np.full(len(x), 0.5)
        mean_depths = sum(tree.values(x)[:, 0] for tree in self.trees) / len(self.trees)
        return 2 ** (-mean_depths / expected_depth(self.tree_rows))

    def with_score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        require_numeric(df, self.columns)
        return df.withColumn(
            output_col,
            apply_matrix_udf(self._scores, assemble_vector(df, self.columns), "double"),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (
            self.with_score(dataset, "_score")
            .filter(col("_score") <= self.limit)
            .drop("_score")
        )


@dataclass(eq=False)
class IsolationForest(Step):
    """Fit each tree on its own subsample in a Spark task, then score all rows and threshold at an exact quantile."""

    columns: Sequence[str]
    contamination: float = 0.05
    n_trees: int = 100
    tree_rows: int = 256
    seed: int = 0
    key: str = ROW_KEY

    def _fit(self, dataset: DataFrame) -> IsolationModel:
        return self.fit_and_score(dataset.select(quote_all([self.key, *self.columns])))[
            0
        ]

    def fit_and_score(self, df: DataFrame) -> tuple[IsolationModel, DataFrame]:
        """Return the fitted model and the input rows with the ``score`` column used to set its threshold."""
        n_rows = aggregate_with_validation(df, self.columns).n_rows
        sample_size = min(self.tree_rows, n_rows)
        model = IsolationModel(
            list(self.columns),
            self._grow(df, n_rows, sample_size) if n_rows else [],
            sample_size,
        )
        scored_df = checkpoint(model.with_score(df))
        ((threshold,),) = quantiles(
            scored_df, ["score"], [1 - exact(self.contamination)]
        )
        return replace(model, limit=threshold or 1.0), scored_df

    def _grow(self, df: DataFrame, n_rows: int, sample_size: int) -> list[Tree]:
        spark = df.sparkSession
        seed = self.seed
        max_depth = math.ceil(math.log2(max(self.tree_rows, 2)))
        pool_size = min(self.n_trees * sample_size, n_rows)
        rng = np.random.default_rng(seed)
        features_df = df.select(
            quote(self.key), assemble_vector(df, self.columns).alias("_point")
        )
        pool_df = sample_without_replacement(
            features_df, pool_size, seed, self.key, n_rows
        )
        indices = np.concatenate(
            [
                rng.choice(pool_size, sample_size, replace=False)
                for _ in range(self.n_trees)
            ]
        )
        assignments_df = spark.createDataFrame(
            pa.table(
                {"draw_no": indices, "_tree": np.arange(len(indices)) // sample_size}
            )
        )

        def fit_tree(sample: pa.Table) -> pa.Table:
            tree_id = sample["_tree"][0].as_py()
            tree = _grow_isolation_tree(
                to_matrix(sample["_point"]),
                max_depth,
                np.random.default_rng([seed, tree_id]),
            )
            return pa.table({"number": [tree_id], "tree": [pickle.dumps(tree)]})

        ship_package(spark)
        samples_df = lookup_join(
            pool_df, assignments_df, ["draw_no"], len(indices), how="inner"
        )
        samples_by_tree = samples_df.repartition(
            min(parallelism(spark), self.n_trees), "_tree"
        ).groupBy("_tree")
        pickled_trees = samples_by_tree.applyInArrow(
            fit_tree, "number BIGINT, tree BINARY"
        ).collect()
        return [pickle.loads(tree) for _, tree in sorted(pickled_trees)]
