"""Tests for linear, logistic, Bayes and kernel models and shared training infrastructure."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from fitloom.errors import InputError
from fitloom.models import blocks, logistic, solvers
from fitloom.models.base import Sample, TrainingSet, fit_all
from fitloom.models.linear import LinearRegression
from fitloom.operators.imputation import Imputer
from fitloom.operators.scaling import LinearScaler
from tests import brute_force as brute
from tests.brute_force import column

RNG = np.random.default_rng(0)
LABELS = RNG.integers(3, size=450)
BLOBS = RNG.normal(size=(450, 2)) * 0.6 + np.array([[-2, 0], [2, 0], [0, 3]])[LABELS]


@pytest.fixture
def training(frame):
    def build_training_set(x, y, classify=True):
        df = frame(x, y=y, fold=np.arange(len(y)) % 3)
        return TrainingSet(df, df.columns[1:-2], "y", classify, n_folds=3)

    return build_training_set


def test_fit_reports_all_validation_errors(frame):
    df = frame(x=[1.0, np.nan], s=["a", "b"], v=[[1.0], [None]], y=[0, 0])
    with pytest.raises(
        InputError, match="price is absent; s is text; x has missing values"
    ):
        TrainingSet(df, "x, s", "price", classify=True)
    with pytest.raises(InputError, match="v has missing values"):
        TrainingSet(df, "v", "y", classify=False)
    with pytest.raises(InputError, match="equally long"):
        TrainingSet(frame(v=[[1.0], [1.0, 2.0]], y=[0, 1]), "v", "y", classify=True)
    with pytest.raises(InputError, match="no rows"):
        TrainingSet(df.filter("y > 0"), "x", "y", classify=False)
    with pytest.raises(InputError, match="only one class"):
        logistic.LogisticRegression().fit(
            TrainingSet(df.filter("row_id = 0"), "x", "y", classify=True)
        )


def test_collinear_features_get_minimum_norm_coefficients(training):
    a = RNG.normal(size=50)
    x = np.column_stack([a, 1000 * a, np.full(50, 0.1), RNG.normal(size=50)])
    y = 3 * a + x[:, 3] + 7
    model = LinearRegression().fit(training(x, y, classify=False))
    assert not model.is_unique and model.intercept == pytest.approx(7)
    assert_allclose(
        model.coefficients, np.linalg.pinv(x - x.mean(axis=0), 1e-12) @ y, atol=1e-10
    )


def test_recovers_polynomial_from_large_unscaled_values(training):
    x = RNG.uniform(1000, 9000, (60, 1))
    data = training(
        x, 2 + x[:, 0] - 0.5 * x[:, 0] ** 2 + 1e-4 * x[:, 0] ** 3, classify=False
    )
    model = LinearRegression(degree=3).fit(data)
    assert_allclose(
        [model.intercept, *model.coefficients], [2, 1, -0.5, 1e-4], rtol=1e-6
    )
    assert_allclose(column(model.transform(data.rows), "prediction"), model.predict(x))


@pytest.mark.parametrize("max_newton_coefficients", [0, 100])
def test_both_softmax_solvers_converge_to_optimum(training, max_newton_coefficients):
    learner = logistic.LogisticRegression(
        max_newton_coefficients=max_newton_coefficients
    )
    intercepts, weights = brute.fit_softmax(BLOBS, LABELS, n_steps=3000)
    probs = learner.fit(training(BLOBS, LABELS * 10)).predict(BLOBS)
    assert_allclose(probs, brute.softmax(BLOBS @ weights + intercepts), atol=1e-6)


@pytest.mark.parametrize("max_curvature_side", [2048, 1])
def test_hessian_vector_products_match_full_hessian_for_binary_model(
    training, monkeypatch, max_curvature_side
):
    monkeypatch.setattr(solvers, "MAX_CURVATURE_SIDE", max_curvature_side)
    x = np.column_stack([BLOBS * [1, 1000], BLOBS.prod(axis=1)])
    learners = [
        logistic.LogisticRegression(max_newton_coefficients=limit) for limit in (0, 100)
    ]
    (hessian_free,), (newton,) = fit_all(
        learners, training(x, (LABELS + np.arange(450) % 9 // 8) % 2), [Sample()]
    )
    assert_allclose(hessian_free.predict(x), newton.predict(x), atol=1e-6)


@pytest.mark.parametrize("learner", [logistic.LogisticRegression()])
def test_excluding_fold_matches_fitting_on_remaining_rows(training, learner):
    is_train = np.arange(450) % 3 != 1
    y = (LABELS > 0) * 1
    model = learner.fit_many(training(BLOBS, y), [Sample(), Sample(without_fold=1)])[1]
    assert_allclose(
        model.predict(BLOBS),
        learner.fit(training(BLOBS[is_train], y[is_train])).predict(BLOBS),
        atol=1e-9,
    )


@pytest.mark.parametrize("max_dealt_shards_per_core", [0, 8])
def test_executor_side_aggregation_preserves_sums(
    training, monkeypatch, max_dealt_shards_per_core
):
    monkeypatch.setattr(blocks, "MAX_DEALT_SHARDS_PER_CORE", max_dealt_shards_per_core)
    monkeypatch.setattr(blocks, "MAX_SHARD_CELLS", 200)
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    monkeypatch.setattr(blocks, "parallelism", lambda _: 3)
    data = training(BLOBS, LABELS)
    data.rows = data.rows.repartition(11, "y")
    with data.blocks() as cached:
        assert cached.n_shards == 6
        assert cached._entries.rdd.getNumPartitions() == (
            9 if max_dealt_shards_per_core else 11
        )
        assert_allclose(
            cached.total(lambda block: block.x.sum(axis=0), n_bytes=2**40),
            BLOBS.sum(axis=0),
        )
        counts = cached.total_each(
            range(3),
            lambda block, label: (block.y == label).sum(),
            lambda _, n: -n,
            2**40,
        )
        assert counts == (-np.bincount(LABELS)).tolist()


@pytest.fixture
def collected_bytes(monkeypatch):
    """Record the byte sizes of the aggregates collected to the Spark driver in each pass."""
    sizes_per_pass = []

    def collect_and_record_sizes(df):
        sums = df.toArrow()
        sizes_per_pass.append([len(value.as_py()) for value in sums["value"]])
        return blocks._entries(sums.to_batches())

    monkeypatch.setattr(blocks, "_collect", collect_and_record_sizes)
    return sizes_per_pass


def test_wide_logistic_model_collects_one_curvature_matrix_across_shards(
    frame, collected_bytes
):
    df = frame(v=list(np.tile(BLOBS[:60], 200)), y=LABELS[:60])
    model = logistic.LogisticRegression(c=1e-4, tolerance=1e-3).fit(
        TrainingSet(df, "v", "y", classify=True)
    )
    assert (model.predict(np.tile(BLOBS, 200)).argmax(axis=1) == LABELS).mean() > 0.9
    assert {len(sizes) for sizes in collected_bytes if max(sizes) > 400**2} == {1}


@pytest.mark.parametrize(
    ("n_cores", "n_needed", "n_shards"),
    [(8, 3, 4), (6, 4, 6), (12, 4, 4), (12, 15, 24)],
)
def test_multi_model_shard_count_balances_load_across_cores(
    frame, monkeypatch, n_cores, n_needed, n_shards
):
    monkeypatch.setattr(blocks, "parallelism", lambda _: n_cores)
    assert (
        blocks.choose_shard_count(
            frame(y=[0]), n_needed * blocks.MAX_SHARD_CELLS // 16, 14, n_models=100
        )
        == n_shards
    )
