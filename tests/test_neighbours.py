import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, lit
from fitloom.operators import neighbours
from fitloom.operators.neighbours import NeighbourIndex, to_points
from tests import brute_force as brute
from tests.brute_force import column

FEATURES = ["x0", "x1", "x2"]


def make_skewed_points(n_rows: int, seed: int) -> np.ndarray:
    """Generate points with many tied distances, about a third at the origin, and a few outliers."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_rows, 3)).round(1) * (rng.random((n_rows, 1)) > 1 / 3)
    x[:3] += 50
    return x


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_TILE_POINTS", 60)


@pytest.mark.parametrize(
    ("metric", "limit", "value"),
    [
        ("euclidean", "MAX_TASK_QUERIES", 20),
        ("manhattan", "MAX_SAMPLE_CELLS", 200),
        ("chebyshev", "MIN_TILE_POINTS", 1),
    ],
)
def test_knn_search_is_exact_across_partitioning_limits(
    frame, monkeypatch, small_tiles, metric, limit, value
):
    monkeypatch.setattr(neighbours, limit, value)
    points = make_skewed_points(700, 0)
    queries = make_skewed_points(150, 1)
    index = NeighbourIndex(
        to_points(frame(points), FEATURES, "row_id", label=lit(0)), 3, 7
    )
    actual = sorted(
        index.nearest(to_points(frame(queries), FEATURES, "row_id"), metric).collect()
    )
    expected_ids, expected_distances = brute.nearest(queries, points, 7, metric)
    assert [
        [neighbour.id for neighbour in row.neighbours] for row in actual
    ] == expected_ids.tolist()
    assert_allclose(
        [[neighbour.distance for neighbour in row.neighbours] for row in actual],
        expected_distances,
    )


def test_radius_search_uses_per_query_radius(frame, small_tiles):
    x = np.random.default_rng(0).normal(size=(300, 3))
    radii = np.linspace(0, 0.8, 300)
    points = to_points(frame(x, radius=radii), FEATURES, "row_id", radius=col("radius"))

    def list_pairs(tile_points, queries, batches):
        query_ids = queries["id"].to_numpy()
        point_ids = tile_points["id"].to_numpy()
        pairs = [
            [query_ids[q[i]], point_ids[p[j]]]
            for q, p, dist in batches
            for i, j in np.argwhere(np.isfinite(dist))
        ]
        return pa.table({"pair": pa.array(pairs, pa.list_(pa.int64()))})

    pairs_df = neighbours.search_within_radius(
        points, points, 3, list_pairs, "pair ARRAY<BIGINT>"
    )
    actual = sorted(row.pair for row in pairs_df.collect())
    assert actual == np.argwhere(brute.distances(x, x) <= radii[:, None]).tolist()
