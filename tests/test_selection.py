import numpy as np
import pytest

from fitloom.errors import InputError
from fitloom.models.trees.forest import RandomForest
from fitloom.operators import (
    feature_scores,
    neighbour_information,
    neighbours,
    selection,
)
from tests import brute_force as brute

FEATURES = ["x0", "x1", "x2"]


def test_top_k_prefers_later_feature_on_ties_and_ranks_nan_last():
    result = selection.Selection.best(
        list("abcd"), np.array([1.0, -5.0, 1.0, np.nan]), 1
    )
    assert result.kept == ["c"] and result.scores["d"] is None
    assert selection.Selection.best(
        list("abcd"), np.array([1.0, -5.0, 1.0, np.nan]), 3
    ).kept == list("abc")


def test_selectors_handle_constant_and_all_missing_features(frame):
    df = frame([[0.1, np.nan, n] for n in range(30)], y=-np.arange(30))
    assert selection.VarianceSelector(FEATURES, "y").fit(df).scores == {
        "x0": 0.0,
        "x1": None,
        "x2": pytest.approx(899 / 12),
    }
    result = selection.CorrelationSelector(FEATURES, "y", 0.9).fit(df)
    assert result.scores == {"x0": None, "x1": None, "x2": pytest.approx(-1)}
    assert result.transform(df).columns == ["row_id", "x2", "y"]


def test_negative_correlation_is_selected_only_with_absolute_scores(frame):
    df = frame([[0, 3], [0, 2], [1, 1]], y=[1, 2, 3])
    for absolute, expected in ((False, "x0"), (True, "x1")):
        assert selection.UnivariateSelector(
            FEATURES[:2], "y", "r_regression", 1, absolute
        ).fit(df).kept == [expected]


def test_chi_squared_and_anova_f_on_degenerate_features(frame):
    df = frame([[0, 1, 1], [0, 1, 3], [0, 2, 4], [0, 2, 8]], y=[0, 0, 1, 1])
    np.testing.assert_allclose(
        feature_scores.chi_squared(df, FEATURES, "y"), [np.nan, 2 / 3, 4]
    )
    np.testing.assert_allclose(
        feature_scores.anova_f(df, FEATURES, "y"), [np.nan, np.nan, 3.2]
    )
    assert np.isnan(feature_scores.anova_f(df.where("y = 0"), FEATURES, "y")).all()
    with pytest.raises(InputError, match="not negative: x0"):
        feature_scores.chi_squared(frame(x0=[-1, 1], y=[0, 1]), ["x0"], "y")


def test_mutual_information_detects_nonlinear_dependence(frame):
    rng = np.random.default_rng(0)
    signal, noise = rng.normal(size=(2, 8000))
    df = frame(
        x0=signal,
        x1=rng.normal(size=8000),
        x2=np.ones(8000),
        label=(abs(signal) > 0.6745) * 1,
        y=signal + noise,
    )
    classification_scores = feature_scores.information_with_class(df, FEATURES, "label")
    np.testing.assert_allclose(classification_scores, [np.log(2), 0, 0], atol=0.04)
    np.testing.assert_allclose(
        feature_scores.information_with_value(df, FEATURES, "y"),
        [np.log(2) / 2, 0, 0],
        atol=0.03,
    )
    assert classification_scores[2] == 0


@pytest.mark.parametrize("method", selection.ELIMINATION_MODELS)
def test_recursive_elimination_drops_noise_feature_first(frame, method):
    x = np.random.default_rng(0).normal(size=(400, 3))
    df = frame(x, y=(x @ [1, 0, 3] > 0) * 1)
    eliminator = selection.RecursiveEliminator(
        FEATURES, "y", 1, method, RandomForest(n_trees=10, max_depth=3)
    )
    assert eliminator.fit(df).scores == {"x0": 2, "x1": 3, "x2": 1}


def test_pca_replaces_redundant_features_with_uncorrelated_components(frame):
    a, b = np.random.default_rng(0).normal(size=(2, 100))
    df = frame(y=np.arange(100), x0=a, x1=1000 * a, x2=b, flat=np.full(100, 0.1))
    reduced = (
        selection.PrincipalComponents([*FEATURES, "flat"], "y")
        .fit(df)
        .transform(df)
        .toPandas()
    )
    assert reduced.columns.tolist() == ["row_id", "PC1", "PC2", "y"]
    assert (
        reduced[["PC1", "PC2"]].var(ddof=0).sum() == pytest.approx(3)
        and abs(reduced.PC1.corr(reduced.PC2)) < 1e-9
    )


@pytest.mark.parametrize(
    "selector",
    [
        selection.VarianceSelector,
        selection.CorrelationSelector,
        selection.UnivariateSelector,
        selection.LassoSelector,
        selection.RecursiveEliminator,
        selection.PrincipalComponents,
    ],
)
def test_selectors_reject_missing_target_and_string_features(table, selector):
    df = table("row_id BIGINT, x DOUBLE, s STRING, y INT", [(1, 1.0, "a", 0)])
    with pytest.raises(InputError, match="price"):
        selector(["x"], "price").fit(df)
    with pytest.raises(InputError, match="s is text"):
        selector(["x", "s"], "y").fit(df)


def test_knn_mutual_information_matches_brute_force(
    frame, many_partitions, monkeypatch
):
    monkeypatch.setattr(neighbours, "MAX_TASK_QUERIES", 500)
    rng = np.random.default_rng(0)
    y = np.append(rng.integers(3, size=900), [7, 8, 8, 9, 9, 9])
    noisy = y + rng.normal(size=(2, 906))
    df = frame(np.column_stack([noisy[0], noisy[1].round(), np.full(906, 0.1)]), y=y)
    expected = [
        brute.knn_mutual_information(df.toPandas().set_index("row_id"), name, "y")
        for name in FEATURES
    ]
    for target_type, method in {
        "class": "neighbour_info_classif",
        "value": "neighbour_info_regression",
    }.items():
        result = selection.UnivariateSelector(FEATURES, "y", method, k=2).fit(df)
        assert list(result.scores.values()) == pytest.approx(
            [scores[target_type] for scores in expected], abs=1e-9
        )
        assert result.kept == ["x0", "x1"]
        two_row_result = selection.UnivariateSelector(FEATURES, "y", method).fit(
            df.where("row_id IN (900, 901)")
        )
        assert set(two_row_result.scores.values()) == {0}


def test_knn_mutual_information_is_exact_across_range_boundaries(
    frame, many_partitions, monkeypatch
):
    monkeypatch.setattr(neighbour_information, "STRIP_ROWS", 12)
    rng = np.random.default_rng(1)
    y = np.append(rng.integers(3, size=300), [7, 8, 8, 9, 9, 9])
    noisy = y % 4 + rng.normal(size=(2, 306))
    df = frame(np.column_stack([noisy[0], noisy[1].round(), np.full(306, 0.1)]), y=y)
    expected = [
        brute.knn_mutual_information(df.toPandas().set_index("row_id"), name, "y")
        for name in FEATURES
    ]
    classification_scores = neighbour_information.information_with_class(
        df, FEATURES, "y"
    )
    regression_scores = neighbour_information.information_with_value(df, FEATURES, "y")
    assert classification_scores == pytest.approx(
        [scores["class"] for scores in expected], abs=1e-9
    )
    assert regression_scores == pytest.approx(
        [scores["value"] for scores in expected], abs=1e-9
    )
