"""K-means clustering for one or more values of k at once.

Random restarts, which guard against poor local optima, run on a grid summary. Only the best initialisation for each
k is then refined on the full dataset, and all values of k share those passes. MLlib would scan the table separately
for each k and each restart.
"""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from fitloom.clustering.centres import NearestCentreModel, find_nearest_centres
from fitloom.clustering.summary import GridSummary, build_grid_summary, sums_by
from fitloom.errors import ConvergenceWarning, InputError
from fitloom.models.blocks import Blocks, pack_unlabelled_blocks
from fitloom.stages import ROW_KEY, Step

SUMMARY_CELLS_PER_CLUSTER = 200
MAX_SUMMARY_CELLS = 50_000
N_RESTARTS = 8
MAX_PASSES = 300
TOLERANCE = 0.005


@dataclass(eq=False)
class KMeansModel(NearestCentreModel):
    """Fitted k-means model, with centres in ascending order and the within-cluster sum of squared errors ``sse``."""

    n_rows: int
    sse: float


class _Solution(NamedTuple):
    centres: np.ndarray
    sse: float


class _Assignment(NamedTuple):
    """Assignment step statistics: per-cluster counts and sums, the SSE, and the point farthest from its centre."""

    counts: np.ndarray
    sums: np.ndarray
    sse: float
    farthest: tuple[float, tuple]

    @classmethod
    def of(
        cls, x: np.ndarray, weights: np.ndarray, centres: np.ndarray
    ) -> "_Assignment":
        labels, sq_dists = find_nearest_centres(x, centres)
        counts = np.bincount(labels, weights, len(centres))
        sums = sums_by(labels, x * weights[:, None], len(centres))
        return cls(
            counts,
            sums,
            float(weights @ sq_dists),
            (sq_dists.max(), tuple(x[sq_dists.argmax()])),
        )

    def merge(self, other: "_Assignment") -> "_Assignment":
        totals = (
            self.counts + other.counts,
            self.sums + other.sums,
            self.sse + other.sse,
        )
        return _Assignment(*totals, max(self.farthest, other.farthest))

    def next_centres(self, k: int) -> np.ndarray:
        """Return the means of the non-empty clusters, adding the farthest point if there are fewer than ``k``."""
        means = self.sums[self.counts > 0] / self.counts[self.counts > 0, None]
        sq_dist, row = self.farthest
        return (
            np.vstack([means, row])
            if len(means) < k and sq_dist > 1e-24 * np.square(row).sum() + 1e-300
            else means
        )


def _has_converged(
    centres: np.ndarray, new_centres: np.ndarray, tolerance: float
) -> bool:
    return (
        centres.shape == new_centres.shape
        and np.linalg.norm(new_centres - centres, axis=1).max() <= tolerance
    )


def _init_centres(
    summary: GridSummary, k: int, tolerance: float, rng: np.random.Generator
) -> np.ndarray:
    """Return the best centres from several weighted k-means++ runs on the summary (Arthur and Vassilvitskii, 2007)."""
    points = summary.points
    weights = summary.weights
    runs = []
    for _ in range(N_RESTARTS if k > 1 else 1):
        initial_centres = []
        sq_dists = np.full(len(points), np.inf)
        while len(initial_centres) < k and sq_dists.any():
            sampling_weights = weights * sq_dists if initial_centres else weights
            initial_centres.append(
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ]
            )
            sq_dists = np.minimum(
                sq_dists, ((points - initial_centres[-1]) ** 2).sum(axis=1)
            )
        centres = np.array(initial_centres)
        for _ in range(MAX_PASSES):
            assignment = _Assignment.of(points, weights, centres)
            previous_centres = centres
            centres = assignment.next_centres(k)
            if _has_converged(previous_centres, centres, tolerance):
                break
        runs.append(_Solution(centres, assignment.sse))
    return min(runs, key=lambda run: run.sse).centres


def _assign_all_rows(
    blocks: Blocks, centre_sets: list[np.ndarray]
) -> list[_Assignment]:
    """Compute assignment statistics for several sets of centres in a single pass over the data."""
    return blocks.total(
        lambda block: [
            _Assignment.of(block.x, np.ones(len(block.x)), centres)
            for centres in centre_sets
        ],
        sum(centres.nbytes for centres in centre_sets),
        lambda left, right: list(map(_Assignment.merge, left, right)),
    )


def _find_restart_centres(solutions: dict[int, _Solution]) -> dict[int, np.ndarray]:
    """For each k with a higher SSE than a smaller k, return the best smaller solution's centres to restart from."""
    restarts = {}
    for k, current in solutions.items():
        best = min(
            (solution for size, solution in solutions.items() if size <= k),
            key=lambda solution: solution.sse,
        )
        if best.sse < current.sse:
            restarts[k] = best.centres
    return restarts


def _run_lloyd(
    blocks: Blocks, active_centres: dict[int, np.ndarray], tolerance: float
) -> dict[int, _Solution]:
    """Run Lloyd's algorithm on the full dataset, starting from the given centres for each k."""
    solutions = {}
    for _ in range(MAX_PASSES):
        centres_by_k, active_centres = active_centres, {}
        for (k, centres), assignment in zip(
            centres_by_k.items(), _assign_all_rows(blocks, list(centres_by_k.values()))
        ):
            solutions[k] = _Solution(centres, assignment.sse)
            new_centres = assignment.next_centres(k)
            if not _has_converged(centres, new_centres, tolerance):
                active_centres[k] = new_centres
        active_centres = active_centres or _find_restart_centres(solutions)
        if not active_centres:
            return solutions
    warnings.warn("K-means did not settle", ConvergenceWarning, stacklevel=2)
    return solutions


def fit_kmeans_models(
    df: DataFrame,
    columns: Sequence[str],
    k_values: Sequence[int],
    seed: int = 0,
    key: str = ROW_KEY,
) -> dict[int, KMeansModel]:
    """Fit one model per value of k. A model has fewer than k centres only if there are fewer than k distinct rows."""
    if min(k_values) < 1:
        raise InputError("At least one cluster is needed")
    summary = build_grid_summary(
        df, columns, min(SUMMARY_CELLS_PER_CLUSTER * max(k_values), MAX_SUMMARY_CELLS)
    )
    n_rows = round(summary.weights.sum())
    offsets = summary.points - summary.weights @ summary.points / n_rows
    tolerance = max(
        TOLERANCE * np.sqrt(summary.weights @ (offsets**2).sum(axis=1) / n_rows),
        summary.unit,
    )
    initial_centres = {
        k: _init_centres(summary, k, tolerance, np.random.default_rng([seed, k]))
        for k in k_values
    }
    with pack_unlabelled_blocks(df, columns, key, n_rows) as blocks:
        solutions = _run_lloyd(blocks, initial_centres, tolerance)
    return {
        k: KMeansModel(list(columns), centres[np.lexsort(centres.T[::-1])], n_rows, sse)
        for k, (centres, sse) in sorted(solutions.items())
    }


@dataclass(eq=False)
class KMeans(Step):
    columns: Sequence[str]
    k: int = 3
    seed: int = 0
    key: str = ROW_KEY

    def _fit(self, dataset: DataFrame) -> KMeansModel:
        return fit_kmeans_models(dataset, self.columns, [self.k], self.seed, self.key)[
            self.k
        ]
