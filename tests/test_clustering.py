import numpy as np
import pytest
from numpy.testing import assert_allclose

from fitloom.clustering import cell_grid, centres, density, ward
from fitloom.clustering.kmeans import KMeans, fit_kmeans_models
from fitloom.clustering.mean_shift import MeanShift
from fitloom.clustering.summary import build_grid_summary
from fitloom.errors import InputError
from fitloom.operators import neighbours
from tests import brute_force as brute
from tests.brute_force import column

FEATURES = ["x0", "x1"]
CENTROIDS = np.array([[0.0, 0.0], [6.0, 1.0], [40.0, -30.0]])
CLUSTER_SIZES = [600, 300, 5]


@pytest.fixture
def blobs():
    return (
        CENTROIDS.repeat(CLUSTER_SIZES, axis=0)
        + np.random.default_rng(0).normal(size=(sum(CLUSTER_SIZES), 2)) / 2
    )


def test_grid_summary_respects_size_limit_and_preserves_totals(frame, blobs):
    summary = build_grid_summary(frame(blobs), FEATURES, 40)
    assert 10 < len(summary.points) <= 40 and summary.weights.sum() == len(blobs)
    assert_allclose(summary.weights @ summary.points, blobs.sum(axis=0))


@pytest.mark.parametrize("max_native_terms", [0, 100])
def test_kmeans_finds_small_distant_cluster(
    frame, blobs, monkeypatch, max_native_terms
):
    monkeypatch.setattr(centres, "MAX_NATIVE_TERMS", max_native_terms)
    clustered_df = (
        KMeans(FEATURES, 3)
        .fit(frame(blobs))
        .transform(frame(np.vstack([blobs, [np.nan, 0]])))
    )
    assert column(clustered_df, "cluster_id") == [
        *np.arange(3).repeat(CLUSTER_SIZES),
        None,
    ]


def test_kmeans_has_no_more_centroids_than_distinct_rows(frame):
    models = fit_kmeans_models(
        frame([[0.1, 1], [0.1, 1], [0.1, 1], [0.7, 1]]), FEATURES, [1, 2, 5]
    )
    assert [len(model.centres) for model in models.values()] == [1, 2, 2]
    assert_allclose([model.sse for model in models.values()], [0.27, 0, 0], atol=1e-12)


def test_mean_shift_orders_modes_by_row_count(frame, blobs):
    model = MeanShift(FEATURES, bandwidth=2.5).fit(frame(blobs))
    assert_allclose(model.centres, CENTROIDS, atol=0.5)
    assert len(MeanShift(FEATURES).fit(frame([[1.0, 2.0]] * 3)).centres) == 1


def test_bandwidth_is_estimated_from_all_rows(frame, blobs):
    x = np.vstack([blobs, blobs[:1].repeat(95, axis=0)])
    assert MeanShift(FEATURES).fit(frame(x)).bandwidth == pytest.approx(
        np.sort(brute.distances(x, x))[:, 299].mean()
    )


def assert_exact_density_clusters(
    frame, x: np.ndarray, radius: float, min_neighbours: int
) -> list[int]:
    df = frame(x)
    actual = sorted(
        density.DBSCAN(df, df.columns[1:], radius, min_neighbours).clusters().collect()
    )
    labels = [row.cluster_id for row in actual]
    assert (labels, [row.is_core for row in actual]) == brute.dbscan(
        x, radius, min_neighbours
    )
    return labels


def test_dbscan_handles_rings_noise_and_shared_border_point(frame):
    rng = np.random.default_rng(0)
    angles = rng.uniform(0, 2 * np.pi, 700)
    rings = np.column_stack([np.cos(angles), np.sin(angles)]) * rng.choice(
        [2, 4], (700, 1)
    )
    adjacent_clusters = np.column_stack(
        [
            20 + np.array([0, 0, 0, 0, 0.25, 0.75, 1.25, 1.5, 1.5, 1.5, 1.5]),
            np.zeros(11),
        ]
    )
    x = rng.permutation(
        np.vstack(
            [
                rings,
                adjacent_clusters,
                rng.uniform(-8, 8, (400, 2)),
                np.full((500, 2), -20.0),
            ]
        )
    )
    assert len(set(assert_exact_density_clusters(frame, x, 0.5, 5))) > 5


def test_dense_cells_merge_only_when_linked_by_neighbouring_points(frame, monkeypatch):
    monkeypatch.setattr(cell_grid, "MAX_DIRECT_ROWS", 40)
    line = np.column_stack([np.linspace(0.02, 0.33, 100), np.linspace(0.33, 0.02, 100)])
    separated_lines = np.vstack([line, line + 0.36])
    x = np.vstack(
        [separated_lines, separated_lines + 35.3553, line[[10]] + 35.3553 + 0.35]
    )
    labels = assert_exact_density_clusters(frame, x, 0.5, 5)
    assert len(set(labels)) == 3


@pytest.mark.parametrize(("width", "radius"), [(1, 0.01), (3, 0.45), (5, 1.0)])
def test_dbscan_matches_brute_force_across_dimensions(frame, width, radius):
    x = np.random.default_rng(width).normal(size=(300, width))
    assert (
        len(
            set(
                assert_exact_density_clusters(
                    frame, np.vstack([x, x[:5].repeat(4, axis=0)]), radius, 4
                )
            )
        )
        > 2
    )


def test_dbscan_clusters_dense_6d_data_without_materializing_pairs(frame, monkeypatch):
    rng = np.random.default_rng(0)
    original_meet = neighbours.Tiling.meet
    row_counts = []
    x = np.vstack(
        [
            rng.normal(0, 0.3, (900, 6)),
            rng.normal(3, 0.4, (500, 6)),
            rng.uniform(-2, 5, (100, 6)),
        ]
    )

    def record_row_count(*args):
        result_df = original_meet(*args)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(neighbours, "MIN_TILE_POINTS", 400)
    monkeypatch.setattr(neighbours.Tiling, "meet", record_row_count)
    assert set(assert_exact_density_clusters(frame, x, 1.0, 30)) == {-1, 0, 1}
    assert max(row_counts) < 6 * len(x) < (brute.distances(x, x) <= 1).sum() / 40


def test_dbscan_labels_isolated_points_as_noise(frame):
    assert (
        assert_exact_density_clusters(
            frame, np.array([[0.0, 0], [5, 5], [1e150, -1e150]]), 0.5, 2
        )
        == [-1] * 3
    )


@pytest.mark.parametrize("stop", [{"threshold": 3.0}, {"n_clusters": 4}])
def test_ward_is_exact_within_one_tile(frame, blobs, stop):
    x = np.vstack([blobs[::3], blobs[:30]])
    assert column(
        ward.ward_clusters(frame(x), FEATURES, **stop), "cluster_id"
    ) == brute.ward_labels(x, **stop)


@pytest.mark.parametrize("threshold", [2.0, 0.7])
def test_ward_approximates_exact_clustering_across_tiles(frame, blobs, threshold):
    labels = column(
        ward.ward_clusters(frame(blobs), FEATURES, threshold, tile_clusters=60),
        "cluster_id",
    )
    brute.assert_good_ward_clusters(blobs, labels, threshold)


def test_ward_requires_exactly_one_stopping_criterion(frame, blobs):
    for stop in ({}, {"threshold": 1.0, "n_clusters": 2}):
        with pytest.raises(InputError, match="either"):
            ward.ward_clusters(frame(blobs), FEATURES, **stop)
