"""Extract a table of human-readable rules from a fitted decision tree, with per-node test error."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    left,
    lit,
    min_by,
    sequence,
    struct,
    transform,
    when,
)

from fitloom.cluster import checkpoint
from fitloom.errors import InputError
from fitloom.models.trees.forest import Forest
from fitloom.operators.joins import lookup_join
from fitloom.operators.quantiles import grouped_median

ROOT_NODE = "T"


def _build_splits_table(model: Forest, df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return a table of each node's index (``leaf_id``), path and split, plus its row count and size in bytes."""
    if not model.scores_batches or len(model.trees) != 1:
        raise InputError("Rules are listed for a single tree of limited size")
    (tree,) = model.trees
    nodes = pa.table(
        {
            "leaf_id": range(len(tree.left)),
            "node": [ROOT_NODE + path for path in tree.paths()],
            "feature": pa.array(model.features).take(
                pa.array(tree.feature, mask=tree.is_leaf)
            ),
            "threshold": pa.array(tree.threshold, mask=tree.is_leaf),
        }
    )
    return df.sparkSession.createDataFrame(nodes).coalesce(1), len(nodes), nodes.nbytes


def _compute_node_predictions(
    train_df: DataFrame, model: Forest, medians: bool
) -> DataFrame:
    if model.classes is not None:
        counts = train_df.groupBy("node", "actual").count()
        return counts.groupBy("node").agg(
            min_by("actual", struct(-col("count"), "actual")).alias("prediction")
        )
    if medians:
        return grouped_median(train_df, ["node"], "actual", "prediction")
    return train_df.groupBy("node").agg(avg("actual").alias("prediction"))


def extract_tree_rules(
    model: Forest, leaves_df: DataFrame, medians: bool = False
) -> DataFrame:
    """Return one row per node, computed from the ``leaf_id``, ``is_test`` and ``actual`` columns of ``leaves_df``.

    ``node`` is the path from the root ``T``, with ``R`` where ``feature`` exceeds ``threshold`` and ``L`` otherwise.
    ``feature`` and ``threshold`` are null for leaves. ``n_train`` and ``n_test`` are the node's row counts.
    ``prediction`` is the mean, median or majority class of its training rows. The error is the mean absolute error
    (``test_mae``) or misclassification rate (``test_error``), and is null if the node has no test rows.
    """
    splits_df, n_nodes, n_bytes = _build_splits_table(model, leaves_df)
    paths_df = lookup_join(
        leaves_df.select("leaf_id", "is_test", "actual"),
        splits_df,
        ["leaf_id"],
        n_nodes,
        n_bytes,
    )
    path_prefixes = transform(
        sequence(lit(1), F.length("node")), lambda length: left("node", length)
    )
    node_rows_df = paths_df.select(
        explode(path_prefixes).alias("node"), "is_test", "actual"
    )

    is_test = col("is_test")
    actual = col("actual")
    prediction = col("prediction")
    error = (
        F.abs(actual - prediction)
        if model.classes is None
        else (actual != prediction).cast("double")
    )
    error_name = "test_mae" if model.classes is None else "test_error"
    predictions_df = checkpoint(
        _compute_node_predictions(node_rows_df.filter(~is_test), model, medians)
    )
    grouped_by_node = lookup_join(
        node_rows_df, predictions_df, ["node"], n_nodes, n_bytes
    ).groupBy("node", prediction)
    metrics_df = grouped_by_node.agg(
        count_if(~is_test).alias("n_train"),
        count_if(is_test).alias("n_test"),
        avg(when(is_test, error)).alias(error_name),
    )
    rules_df = splits_df.join(metrics_df, "node")
    return rules_df.select(
        "node", "feature", "threshold", "n_train", "n_test", "prediction", error_name
    )
