"""Check jobs with no SQL equivalent against brute-force references or holdout metrics."""

import hashlib
import json
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from fitloom.jobs import (
    cleaning,
    clustering,
    outliers,
    profiling,
    regression,
    rows,
    scaling,
)
from fitloom.jobs.datasets import (
    FLOWER_MEASUREMENTS,
    HOUSE_FEATURES,
    PATIENT_FEATURES,
    WINE_MEASUREMENTS,
)
from tests import brute_force as brute
from tests.brute_force import read, split

TABLES = "sf0.01"
PATIENT = list(PATIENT_FEATURES)
WINE = list(WINE_MEASUREMENTS)
FLOWER = list(FLOWER_MEASUREMENTS)
JUDGED = list(outliers.OUTLIER_COLUMNS)


def of(*jobs):
    return pytest.mark.parametrize("job", jobs)


@pytest.fixture
def found(result) -> pd.DataFrame:
    pdf = result.to_pandas()
    return pdf.set_index("row_id").sort_index(kind="stable") if "row_id" in pdf else pdf


@pytest.fixture(scope="module")
def patients(data_dir):
    return read(data_dir, "patients", [*PATIENT, "death_event"])


@pytest.fixture(scope="module")
def wines(data_dir):
    return read(data_dir, "wines", [*WINE, "quality"])


@pytest.fixture(scope="module")
def flowers(data_dir):
    return read(data_dir, "flowers", FLOWER)


@pytest.fixture(scope="module")
def labelled_images(data_dir):
    labelled = read(data_dir, "images", ["label"])
    return labelled[labelled.pixels.map(is_whole_image)]


@pytest.fixture(scope="module")
def matrices(data_dir):
    by_name = (
        read(data_dir, "network_weights").sort_values("row_no").groupby("matrix_name")
    )
    return {name: np.stack(group.weights).astype(float) for name, group in by_name}


def assert_binary_outcomes(predictions: pd.DataFrame, actual: pd.Series) -> None:
    assert predictions.actual.to_dict() == actual.to_dict()
    assert predictions.probability.between(0, 1).all()
    assert (predictions.prediction == (predictions.probability > 0.5)).all()


@of(regression.tree_regressor)
def test_regression_tree_predicts_leaf_means(found, data_dir):
    train = found[~found.is_test]
    test = found[found.is_test]
    leaves = train.groupby("leaf_id").actual
    assert test.index.equals(
        split(read(data_dir, "house_sales", [*HOUSE_FEATURES, "price"]))[1].index
    )
    assert len(leaves) <= 256 and leaves.size().min() >= 5
    assert_allclose(found.prediction, found.leaf_id.map(leaves.mean()))
    assert (test.actual - test.prediction).abs().mean() <= 0.6 * (
        test.actual - train.actual.median()
    ).abs().mean()


@of(regression.absolute_error_tree)
def test_absolute_error_tree_predicts_leaf_medians_with_near_reference_error(
    found, data_dir
):
    train, test = split(read(data_dir, "house_sales", [*HOUSE_FEATURES, "price"]))
    leaves = found[~found.is_test].groupby("leaf_id").actual
    errors = (found.actual - found.prediction).abs()
    assert (
        found.index[found.is_test].equals(test.index)
        and len(leaves) <= 256
        and leaves.size().min() >= 5
    )
    assert_allclose(found.prediction, found.leaf_id.map(leaves.median()))
    min_error = brute.least_absolute_error(
        train[list(HOUSE_FEATURES)].to_numpy(), train.price.to_numpy(), 8, 5
    )
    assert errors[train.index].sum() <= 1.02 * min_error
    assert (
        errors[test.index].mean()
        <= 0.55 * (test.price - train.price.median()).abs().mean()
    )


@of(regression.exact_tree_rules)
def test_exact_tree_rules_match_exhaustive_threshold_search(found, data_dir):
    train, test = split(read(data_dir, "house_sales", [*HOUSE_FEATURES, "price"]))
    rules = brute.best_first_rules(
        train[list(HOUSE_FEATURES)].to_numpy(float), train.price.to_numpy(), 84, 16
    )
    splits = found.dropna(subset="feature").itertuples()
    assert {
        row.node: (HOUSE_FEATURES.index(row.feature), row.threshold) for row in splits
    } == rules
    assert len(found) == 2 * len(rules) + 1

    def get_node_prices(sales: pd.DataFrame, node: str) -> pd.Series:
        for depth in range(1, len(node)):
            feature, threshold = rules[node[:depth]]
            sales = sales[
                (sales[HOUSE_FEATURES[feature]] > threshold) == (node[depth] == "R")
            ]
        return sales.price

    for row in found.itertuples():
        y_train = get_node_prices(train, row.node)
        y_test = get_node_prices(test, row.node)
        expected = (
            len(y_train),
            len(y_test),
            y_train.mean(),
            (y_test - y_train.mean()).abs().mean(),
        )
        assert_allclose(
            [row.n_train, row.n_test, row.prediction, row.test_mae], expected
        )


@of(regression.house_price_forest)
def test_price_forest_beats_median_baseline(found, data_dir):
    _, test = split(read(data_dir, "house_sales", [*HOUSE_FEATURES, "price"]), 0.7, 64)
    dates = [
        pd.to_datetime(test.sale_date, format=fmt, errors="coerce")
        for fmt in ("%Y-%m-%d", "%Y%m%dT%H%M%S")
    ]
    assert (
        found.actual.to_dict()
        == test.price[dates[0].notna() | dates[1].notna()].to_dict()
    )
    assert set(found.sale_year) == {2023, 2024} and set(found.sale_month) == set(
        range(1, 13)
    )
    assert (found.actual - found.prediction).abs().mean() <= 0.6 * (
        found.actual - found.actual.median()
    ).abs().mean()


def assert_class_outcomes(
    predictions: pd.DataFrame, classes, min_accuracy: float
) -> None:
    probs = np.stack(predictions.probabilities)
    assert_allclose(probs.sum(axis=1), 1)
    assert (
        probs.min() >= 0
        and (predictions.prediction == np.array(classes)[probs.argmax(axis=1)]).all()
    )
    assert (predictions.prediction == predictions.actual).mean() >= min_accuracy


def is_whole_image(pixels) -> bool:
    return pixels is not None and len(pixels) == 784 and not pd.isna(pixels).any()


@of(regression.svm_regressor)
def test_svm_regressor_meets_minimum_r2_on_wine_quality(found, wines):
    assert found.actual.to_dict() == split(wines)[1].quality.to_dict()
    assert (
        1 - ((found.actual - found.prediction) ** 2).mean() / found.actual.var(ddof=0)
        >= 0.6
    )


@of(regression.house_price_coefficients)
def test_price_coefficients_match_least_squares(found, data_dir):
    sales = read(data_dir, "house_sales", ["price", "area", "bedrooms"])
    median_age = np.floor(sales.age.median())
    design = np.column_stack(
        [np.ones(len(sales)), sales.area, sales.age.fillna(median_age), sales.bedrooms]
    )
    assert_allclose(
        found.iloc[0],
        [len(sales), median_age, *np.linalg.lstsq(design, sales.price)[0]],
    )


@of(outliers.outlier_pca_residual)
def test_drops_sales_with_large_pca_residuals(found, data_dir):
    sales = read(data_dir, "house_sales", JUDGED)[JUDGED]
    centred = (sales - sales.mean()).to_numpy()
    components = np.linalg.svd(centred, full_matrices=False)[2][:3]
    residuals = abs(centred - centred @ components.T @ components)
    assert found.index.equals(
        sales.index[(residuals <= 2 * residuals.std(axis=0)).all(axis=1)]
    )


@of(outliers.outlier_isolation_forest)
def test_isolation_forest_outliers_mostly_agree_across_seeds(
    job, found, spark, data_dir
):
    reseeded_outlier_ids = {
        row.row_id for row in job(spark, data_dir, seed=1).where("is_outlier").collect()
    }
    assert (
        found.score.between(0, 1).all()
        and (found.is_outlier == (found.score > found.score.quantile(0.95))).all()
    )
    assert found.index[found.is_outlier].isin(reseeded_outlier_ids).mean() >= 0.7


@of(scaling.scale_power)
def test_power_exponents_maximise_log_likelihood(found, data_dir):
    sales = read(data_dir, "house_sales", [*scaling.SIZE_FEATURES, "price"])
    for name, power in zip(scaling.SIZE_FEATURES, found.lambdas.iloc[0]):
        x = sales[name].to_numpy()
        assert brute.yeo_johnson_log_likelihood(x, power) > max(
            brute.yeo_johnson_log_likelihood(x, power + step) for step in (-5e-4, 5e-4)
        )
        assert_allclose(
            found[name], brute.standardise(brute.yeo_johnson(x, power)), atol=1e-8
        )


def min_max_scale(flowers: pd.DataFrame) -> np.ndarray:
    x = flowers[FLOWER].to_numpy()
    return (x - x.min(axis=0)) / np.ptp(x, axis=0)


@of(clustering.kmeans_segments)
def test_kmeans_converges_to_near_optimal_centres(found, flowers):
    x = min_max_scale(flowers)
    centres = np.stack(found.groupby("cluster_id").centre.first())
    assert centres.tolist() == sorted(centres.tolist()) and len(centres) == 3
    assert (
        found.cluster_id.tolist() == brute.distances(centres, x).argmin(axis=0).tolist()
    )
    assert all(
        np.linalg.norm(x[found.cluster_id == i].mean(axis=0) - centres[i]) <= 0.005
        for i in range(3)
    )
    assert ((x - np.stack(found.centre)) ** 2).sum() <= 1.01 * brute.kmeans_error(x, 3)


@of(clustering.kmeans_elbow)
def test_elbow_sse_is_correct_and_near_optimal(found, flowers):
    x = min_max_scale(flowers)
    assert (
        found.k.tolist() == found.centres.map(len).tolist() == list(range(1, 10))
        and found.sse.is_monotonic_decreasing
    )
    for row in found.itertuples():
        assert_allclose(
            row.sse, (brute.distances(np.stack(row.centres), x).min(axis=0) ** 2).sum()
        )
        assert row.sse <= 1.1 * brute.kmeans_error(x, row.k, n_restarts=3)


@of(clustering.mean_shift_clusters)
def test_mean_shift_converges_to_density_modes(found, data_dir):
    x = brute.standardise(read(data_dir, "flowers", FLOWER[:2])[FLOWER[:2]].to_numpy())
    centres = np.stack(found.groupby("cluster_id").centre.first())
    bandwidth = found.bandwidth.iloc[0]

    def shift_to_local_mean(points: np.ndarray) -> np.ndarray:
        within_bandwidth = brute.distances(points, x) <= bandwidth
        return within_bandwidth @ x / within_bandwidth.sum(axis=1, keepdims=True)

    kth = int(0.3 * len(x)) - 1
    assert_allclose(
        bandwidth,
        np.mean([np.partition(np.hypot(*(x - row).T), kth)[kth] for row in x]),
        rtol=0.03,
    )
    assert (
        np.linalg.norm(shift_to_local_mean(centres) - centres, axis=1).max()
        <= 0.02 * bandwidth
    )
    assert (
        brute.distances(centres, centres)[np.triu_indices(len(centres), 1)] > bandwidth
    ).all()
    assert (
        found.cluster_id.tolist() == brute.distances(centres, x).argmin(axis=0).tolist()
    )
    modes = x[:: len(x) // 100]
    for _ in range(60):
        modes = shift_to_local_mean(modes)
    assert (brute.distances(centres, modes).min(axis=0) <= bandwidth).mean() >= 0.98


@of(clustering.dbscan_clusters)
def test_dbscan_matches_brute_force(found, data_dir):
    coordinates = read(data_dir, "house_sales", ["x_km", "y_km"])[
        ["x_km", "y_km"]
    ].to_numpy()
    assert (found.cluster_id.tolist(), found.is_core.tolist()) == brute.dbscan(
        coordinates, 0.5, 5
    )


@of(clustering.ward_clusters)
def test_ward_clusters_are_separated_and_compact(found, flowers):
    brute.assert_good_ward_clusters(flowers[FLOWER].to_numpy(), found.cluster_id, 10.0)


@of(profiling.approx_column_profile)
def test_sketches_are_within_error_bounds(found, data_dir):
    sales = read(data_dir, "house_sales")
    for sketch in found.itertuples():
        values = np.sort(sales[sketch.column_name].dropna())
        target_ranks = np.array([0.05, 0.25, 0.5, 0.75, 0.95]) * len(values)
        tolerance = 0.001 * len(values) + 1
        assert (
            sketch.n_values == len(values) and np.isin(sketch.quantiles, values).all()
        )
        assert sketch.n_distinct == pytest.approx(len(set(values)), rel=0.05)
        assert (
            values.searchsorted(sketch.quantiles, "left") <= target_ranks + tolerance
        ).all()
        assert (
            values.searchsorted(sketch.quantiles, "right") - 1
            >= target_ranks - tolerance
        ).all()


@of(cleaning.impute_random)
def test_random_imputation_changes_only_missing_values(found, data_dir):
    raw = read(data_dir, "subscribers")[found.columns[:-1]]
    missing = raw.isna() | raw.isin(list("?!#@$%^&*~"))
    assert (missing | (found[raw.columns] == raw)).all(axis=None) and (
        found.n_filled == missing.sum(axis=1)
    ).all()
    for name in ("tenure", "monthly_charges"):
        filled = found[name][missing[name]]
        assert (
            filled.between(0, 1).all()
            and filled.is_unique
            and abs(filled.mean() - 0.5) <= 1.5 / len(filled) ** 0.5
        )
    assert found.payment_method[missing.payment_method].str.fullmatch("[a-z]{5}").all()


@of(rows.sample_rows)
def test_samples_have_exact_size_and_uniform_coverage(found, data_dir):
    keys = read(data_dir, "house_sales").index
    assert (
        found[found["mode"] == "without_replacement"].index.is_unique
        and found["mode"].nunique() == 2
    )
    for _, sample in found.groupby("mode"):
        assert sorted(sample.draw_no) == list(range(500))
        assert all(
            60 <= count <= 140
            for count in np.bincount(keys.get_indexer(sample.index) * 5 // len(keys))
        )


def rows_of(result) -> Counter:
    return Counter(tuple(row.values()) for row in result.to_pylist())
