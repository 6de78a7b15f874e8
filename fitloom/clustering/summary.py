"""A compact weighted summary of a dataset, used to initialise iterative clustering algorithms."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.errors import InputError
from fitloom.functions.expressions import quote_all
from fitloom.functions.randomness import splitmix64
from fitloom.operators.moments import summarise
from fitloom.operators.validation import aggregate_with_validation

MAX_RESOLUTION_BITS = 24


def sums_by(labels: np.ndarray, values: np.ndarray, n_labels: int) -> np.ndarray:
    """Sum the rows of ``values`` grouped by label."""
    return np.column_stack(
        [np.bincount(labels, column, n_labels) for column in values.T]
    )


@dataclass
class GridSummary:
    """The centroid and row count of each non-empty cell in a grid just coarse enough to fit in ``max_cells``.

    The grid starts at ``origin`` with cell size ``unit``, which is doubled ``n_doublings`` times, one axis at a time.
    """

    origin: np.ndarray
    unit: float
    max_cells: int
    points: np.ndarray
    weights: np.ndarray
    n_doublings: int = 0

    @property
    def side(self) -> float:
        """The longest side of a cell."""
        return self.unit * 2.0 ** -(-self.n_doublings // len(self.origin))

    def _cells(self, n_doublings: int) -> np.ndarray:
        axes = np.arange(len(self.origin))
        cell_sizes = self.unit * 2.0 ** ((n_doublings + axes) // len(axes))
        cell_coords = np.maximum((self.points - self.origin) / cell_sizes, 0).astype(
            np.uint64
        )
        return cell_coords @ (splitmix64(axes.astype(np.uint64)) | np.uint64(1))

    def coarsened(self) -> "GridSummary":
        low = self.n_doublings
        high = (MAX_RESOLUTION_BITS + 1) * len(self.origin)
        while low < high:
            mid = (low + high) // 2
            cell_ids = np.sort(self._cells(mid))
            low, high = (
                (low, mid)
                if (cell_ids[1:] != cell_ids[:-1]).sum() < self.max_cells
                else (mid + 1, high)
            )
        unique_cells, cell_indices = np.unique(self._cells(low), return_inverse=True)
        weights = np.bincount(cell_indices, self.weights)
        means = (
            sums_by(
                cell_indices, self.points * self.weights[:, None], len(unique_cells)
            )
            / weights[:, None]
        )
        return replace(self, points=means, weights=weights, n_doublings=low)

    def merge(self, other: "GridSummary") -> "GridSummary":
        points = np.vstack([self.points, other.points])
        weights = np.concatenate([self.weights, other.weights])
        n_doublings = max(self.n_doublings, other.n_doublings)
        return replace(
            self, points=points, weights=weights, n_doublings=n_doublings
        ).coarsened()


def build_grid_summary(
    df: DataFrame, columns: Sequence[str], max_cells: int
) -> GridSummary:
    """Summarise all rows in two scans. Unlike a sample, the summary cannot miss a small, isolated cluster."""
    stats = aggregate_with_validation(df, columns, low=F.min, high=F.max)
    if not stats.n_rows:
        raise InputError("There are no rows to cluster")
    origin = stats.low
    unit = float((stats.high - stats.low).max() or 1.0) / 2**MAX_RESOLUTION_BITS
    quoted_columns = quote_all(columns)
    return summarise(
        df,
        quoted_columns,
        lambda x: GridSummary(origin, unit, max_cells, x, np.ones(len(x))).coarsened(),
    )
