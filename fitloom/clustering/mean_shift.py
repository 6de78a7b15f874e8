"""Mean shift with a flat kernel (Comaniciu and Meer, 2002).

Using every row as a seed would be quadratic. Instead, rows are binned into cells of half the bandwidth, with one seed
per non-empty cell. Seeds first converge on a grid summary, and the few distinct peaks are then refined on all rows.
"""

import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, floor

from fitloom.cluster import parallelism
from fitloom.clustering.centres import DISTANCES_PER_CHUNK, NearestCentreModel
from fitloom.clustering.summary import GridSummary, build_grid_summary
from fitloom.errors import ConvergenceWarning, InputError
from fitloom.functions.arrays import (
    chunks,
    apply_matrix_udf,
    squared_distances,
    assemble_vector,
)
from fitloom.models.blocks import Block, Blocks, pack_unlabelled_blocks
from fitloom.sources.tables import collect_at_most
from fitloom.stages import ROW_KEY, Step

MAX_PEAKS = 50_000
MAX_ITERATIONS = 300
# A seed has converged when its shift is at most this fraction of the bandwidth.
SUMMARY_TOLERANCE = 1e-4
TOLERANCE = 2e-3


@dataclass(eq=False)
class MeanShiftModel(NearestCentreModel):
    """Density peaks, sorted in descending order by the number of rows within ``bandwidth``."""

    bandwidth: float


def _window_sums(
    positions: np.ndarray, x: np.ndarray, weights: np.ndarray, bandwidth: float
) -> np.ndarray:
    """Return the total weight and weighted coordinate sums of the points within the bandwidth of each position."""
    weighted = np.column_stack([weights, x * weights[:, None]])
    slices = chunks(len(x), DISTANCES_PER_CHUNK // len(positions))
    return sum(
        (squared_distances(positions, x[rows]) <= bandwidth**2).astype(float)
        @ weighted[rows]
        for rows in slices
    )


def _distributed_window_sums(
    blocks: Blocks, bandwidth: float, positions: np.ndarray
) -> np.ndarray:
    def sum_block(block: Block) -> np.ndarray:
        return _window_sums(positions, block.x, np.ones(len(block.x)), bandwidth)

    return blocks.total(sum_block, 2 * positions.nbytes)


def _shift_to_peaks(
    seeds: np.ndarray, window_sums: Callable, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Shift each seed to its window mean until convergence, and return the final positions and window weights."""
    positions = seeds.copy()
    counts = np.zeros(len(seeds))
    active = np.arange(len(seeds))
    for _ in range(MAX_ITERATIONS):
        sums = window_sums(positions[active])
        counts[active] = sums[:, 0]
        means = np.divide(
            sums[:, 1:], sums[:, :1], where=sums[:, :1] > 0, out=positions[active]
        )
        not_converged = np.linalg.norm(means - positions[active], axis=1) > tolerance
        active = active[not_converged]
        positions[active] = means[not_converged]
        if not len(active):
            return positions, counts
    warnings.warn("Mean shift did not settle", ConvergenceWarning, stacklevel=2)
    return positions, counts


def _suppress_nearby_peaks(
    peaks: np.ndarray, counts: np.ndarray, bandwidth: float
) -> np.ndarray:
    """Select peaks by descending count, dropping any within one bandwidth of an already selected peak."""
    remaining = peaks[np.lexsort((*peaks.T, -counts))]
    selected = []
    while len(remaining):
        selected.append(remaining[0])
        remaining = remaining[
            np.linalg.norm(remaining - remaining[0], axis=1) > bandwidth
        ]
    return np.array(selected)


@dataclass(eq=False)
class MeanShift(Step):
    """Mean shift estimator. ``bandwidth`` defaults to the mean distance from a row to its k-th nearest neighbour.

    Here k is ``quantile`` times the row count. Distances are computed against a weighted summary of all rows in up
    to ``summary_cells`` grid cells.
    """

    columns: Sequence[str]
    bandwidth: float | None = None
    quantile: float = 0.3
    summary_cells: int = 4096
    key: str = ROW_KEY

    def _fit(self, dataset: DataFrame) -> MeanShiftModel:
        summary = build_grid_summary(dataset, self.columns, self.summary_cells)
        n_rows = round(summary.weights.sum())
        bandwidth = (
            self._estimate_bandwidth(dataset, summary)
            if self.bandwidth is None
            else float(self.bandwidth)
        )
        if len(summary.points) == 1 and bandwidth >= 0:
            return MeanShiftModel(list(self.columns), summary.points, bandwidth)
        if bandwidth <= summary.unit:
            raise InputError(
                "The bandwidth must be positive; give one for a table of few distinct rows"
            )
        if bandwidth < summary.side:
            raise InputError(
                f"The bandwidth is below the summary's cell size {summary.side:.3g}; allow more cells"
            )

        seeds = self._rough_peaks(dataset, summary, bandwidth)
        with pack_unlabelled_blocks(dataset, self.columns, self.key, n_rows) as blocks:
            peaks, counts = _shift_to_peaks(
                seeds,
                partial(_distributed_window_sums, blocks, bandwidth),
                TOLERANCE * bandwidth,
            )
        return MeanShiftModel(
            list(self.columns),
            _suppress_nearby_peaks(peaks, counts, bandwidth),
            bandwidth,
        )

    def _estimate_bandwidth(self, df: DataFrame, summary: GridSummary) -> float:
        k = max(int(round(summary.weights.sum()) * self.quantile), 1)

        def compute_knn_distances(x: np.ndarray) -> np.ndarray:
            sq_distances = squared_distances(x, summary.points)
            rows = np.arange(len(x))
            nearest_first = sq_distances.argsort(axis=1)
            kth_index = (summary.weights[nearest_first].cumsum(axis=1) < k).sum(axis=1)
            return np.sqrt(sq_distances[rows, nearest_first[rows, kth_index]])

        def compute_knn_distances_chunked(x: np.ndarray) -> np.ndarray:
            slices = chunks(len(x), DISTANCES_PER_CHUNK // len(summary.points))
            return np.concatenate([compute_knn_distances(x[rows]) for rows in slices])

        points = (
            df.select(assemble_vector(df, self.columns).alias("point"))
            .groupBy("point")
            .count()
        )
        repartitioned = points.repartition(parallelism(df.sparkSession))
        distances = repartitioned.withColumn(
            "reach",
            apply_matrix_udf(compute_knn_distances_chunked, col("point"), "double"),
        )
        return distances.agg(
            F.sum(col("count") * col("reach")) / F.sum("count")
        ).first()[0]

    def _rough_peaks(
        self, df: DataFrame, summary: GridSummary, bandwidth: float
    ) -> np.ndarray:
        def compute_cell_means(points: DataFrame, cell_size: float) -> DataFrame:
            coords = [col("point")[axis] for axis in range(len(self.columns))]
            cells = points.select(
                "point",
                array(*(floor(coord / cell_size) for coord in coords)).alias("cell"),
            )
            return cells.groupBy("cell").agg(array(*map(avg, coords)).alias("point"))

        def shift_seeds(seeds: np.ndarray) -> np.ndarray:
            window_sums = partial(
                _window_sums,
                x=summary.points,
                weights=summary.weights,
                bandwidth=bandwidth,
            )
            return _shift_to_peaks(seeds, window_sums, SUMMARY_TOLERANCE * bandwidth)[0]

        seeds = compute_cell_means(
            df.select(assemble_vector(df, self.columns).alias("point")), bandwidth / 2
        )
        repartitioned = seeds.repartition(parallelism(df.sparkSession))
        shifted = repartitioned.withColumn(
            "point", apply_matrix_udf(shift_seeds, col("point"), "array<double>")
        )
        peaks = compute_cell_means(shifted, bandwidth / 16)
        peak_rows = collect_at_most(
            peaks, MAX_PEAKS, "possible density peaks; use a wider bandwidth"
        )
        return np.array(sorted(row.point for row in peak_rows))
