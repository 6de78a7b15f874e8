"""Tests for cluster execution behaviour: query plans and recovery from executor loss."""

import re

import numpy as np
import pytest
from numpy.testing import assert_allclose

from fitloom import cluster
from fitloom.errors import InputError
from fitloom.functions.arrays import map_batches
from fitloom.models import blocks
from fitloom.models.base import TrainingSet
from fitloom.models.linear import LinearRegression
from fitloom.models.logistic import LogisticRegression
from fitloom.models.trees.forest import RandomForest
from fitloom.operators import evaluation, joins
from fitloom.operators.encoding import LabelEncoder
from fitloom.operators.imputation import Imputer
from fitloom.operators.outliers import PercentileRule
from fitloom.operators.ranking import number_rows
from fitloom.operators.scaling import LinearScaler
from fitloom.plans.experiment import Experiment
from tests.brute_force import column

X = np.random.default_rng(0).normal(size=(400, 2))


@pytest.fixture
def stored(frame, workspace):
    return workspace.save(
        frame(X, y=(X.prod(axis=1) > 0) * 1, note=["unused"] * 400), "rows"
    )


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def simulate_executor_loss(spark) -> None:
    """Drop all executor state: cached partitions and shuffle output."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    for rdd_id in java_context.getPersistentRDDs().keys():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_fitted_bounds_are_pushed_down_and_columns_are_pruned(stored, capsys):
    plan = get_query_plan(
        PercentileRule(["x0"]).fit(stored).transform(stored).select("row_id"), capsys
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(x0", plan)
    assert "ReadSchema: struct<row_id:bigint,x0:double>" in plan


@pytest.mark.parametrize("learner", [LinearRegression(), LogisticRegression()])
def test_linear_models_preprocess_and_score_without_python_udfs_or_shuffle(
    stored, capsys, learner
):
    features = ["x0", "x1"]
    experiment = Experiment.of(
        stored, features, "y", classify=not isinstance(learner, LinearRegression)
    )
    experiment = experiment.prepared(Imputer(features), LinearScaler(features))
    assert not re.search(
        "Python|Exchange|note",
        get_query_plan(experiment.outcomes(learner.fit(experiment.data)), capsys),
    )


def test_lookup_table_is_broadcast_only_within_size_limit(stored, monkeypatch):
    encoder = LabelEncoder(["x0"]).fit(stored)
    salted_keys = []
    monkeypatch.setattr(
        joins,
        "salted_join",
        lambda df, lookup_df, on, how, _: salted_keys.append(on)
        or df.join(lookup_df, on, how),
    )
    encoder.transform(stored)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 399 * joins.BYTES_PER_ENTRY)
    encoder.transform(stored)
    assert salted_keys == [["x0"]]


def test_ranking_metric_windows_are_partitioned_within_groups(stored, capsys):
    outcomes = stored.selectExpr(
        "note", "y AS actual", "array(1 - x0, x0) AS probabilities"
    )
    plan = get_query_plan(evaluation.probability_metrics(outcomes, ["note"]), capsys)
    score_windows = re.findall(r"windowspecdefinition\(([^()]*descending)", plan)
    assert score_windows and all("_part" in keys for keys in score_windows)


def test_row_numbers_are_stable_after_executor_loss(spark, stored, many_partitions):
    numbered_df = number_rows(stored.repartition(5), ["x0"]).rows
    simulate_executor_loss(spark)
    assert column(numbered_df, "position") == X[:, 0].argsort().argsort().tolist()


@pytest.mark.parametrize(
    "learner",
    [RandomForest(3, branch_rows=150)],
)
def test_fit_is_unaffected_by_executor_loss_before_every_pass(
    spark, stored, monkeypatch, learner
):
    data = TrainingSet(stored, ["x0", "x1"], "y", classify=True)
    baseline_model = learner.fit(data)
    original_collect = blocks._collect
    monkeypatch.setattr(
        blocks,
        "_collect",
        lambda df: simulate_executor_loss(spark) or original_collect(df),
    )
    assert_allclose(learner.fit(data).predict(X), baseline_model.predict(X))


def test_fit_does_not_unpersist_blocks_of_another_fit(stored):
    data = TrainingSet(stored, ["x0", "x1"], "y", classify=True)
    with data.blocks() as cached_blocks:
        data.blocks().release()
        assert cached_blocks._entries.storageLevel.useMemory
    assert not cached_blocks._entries.storageLevel.useMemory


@pytest.fixture
def no_chosen_batch_size(spark):
    """Unset the session-wide batch size left by tokenization, which would override the per-pass batch size."""
    previous_value = spark.conf.get(cluster._BATCH_BYTES_CONF, None)
    spark.conf.unset(cluster._BATCH_BYTES_CONF)
    yield
    if previous_value is not None:
        spark.conf.set(cluster._BATCH_BYTES_CONF, previous_value)


def test_pass_sends_workers_one_large_block_per_batch(spark, no_chosen_batch_size):
    df = spark.range(4, numPartitions=1).selectExpr(
        "id AS key", "binary(repeat(string(id), 2000000)) AS value"
    )

    def get_batch_sizes(batches):
        return blocks._serialize_entries((0, len(batch)) for batch in batches)

    assert [
        size for _, size in blocks._collect(map_batches(df, get_batch_sizes, df.schema))
    ] == [1, 1, 1, 1]


def test_blocks_are_materialized_before_first_pass(spark, stored):
    n_packed = spark.sparkContext.accumulator(0)
    with blocks.Blocks.of_tables(stored, lambda table: n_packed.add(len(table))):
        assert n_packed.value == len(X)


def test_cluster_requires_shared_checkpoint_directory(spark, monkeypatch):
    monkeypatch.setattr(cluster, "CHECKPOINT_SETTING", "spark.fitloom.unset")
    monkeypatch.setattr(cluster, "is_single_machine", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(InputError, match="all executors share"):
        cluster.checkpoint(spark.range(1))
