"""Single-pass second moments of many columns: each task aggregates its rows, then the partial results are merged."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fitloom.cluster import parallelism
from fitloom.errors import InputError
from fitloom.functions.arrays import map_batches, to_vector
from fitloom.functions.expressions import quote_all
from fitloom.operators.validation import require_complete, require_numeric

Summary = TypeVar("Summary")

CORES_PER_MERGE_TASK = 16


def _merge_summaries(summaries: Iterable) -> Iterator[pa.RecordBatch]:
    merged = None
    for summary in summaries:
        merged = summary if merged is None else merged.merge(summary)
    if merged is not None:
        yield pa.record_batch({"summary": [pickle.dumps(merged)]})


def summarise(
    df: DataFrame,
    expressions: Sequence[Column | str],
    summarise_matrix: Callable[[np.ndarray], Summary],
) -> Summary | None:
    """Aggregate numeric expressions into a fixed-size summary with a ``merge`` method. Return None for empty input."""

    def summarise_partition(batches):
        matrices = (
            np.column_stack([to_vector(column) for column in batch.columns])
            for batch in batches
        )
        return _merge_summaries(
            summarise_matrix(matrix) for matrix in matrices if len(matrix)
        )

    def merge_partials(batches):
        return _merge_summaries(
            pickle.loads(summary.as_py())
            for batch in batches
            for summary in batch["summary"]
        )

    names = [f"v{i}" for i in range(len(expressions))]
    numeric_df = (
        df.select(*expressions)
        .toDF(*names)
        .select(*(col(name).cast("double") for name in names))
    )
    partials_df = map_batches(numeric_df, summarise_partition, "summary BINARY")
    n_merge_tasks = parallelism(df.sparkSession) // CORES_PER_MERGE_TASK
    for n_tasks in (n_merge_tasks, 1) if n_merge_tasks > 1 else (1,):
        partials_df = map_batches(
            partials_df.repartition(n_tasks), merge_partials, "summary BINARY"
        )
    rows = partials_df.collect()
    return pickle.loads(rows[0].summary) if rows else None


@dataclass
class Moments:
    """Row count, column means and ranges, and the triangular QR factor of the centred data.

    ``factor.T @ factor`` is the matrix of centred cross-products. Storing the factor instead (a tall-skinny QR
    decomposition) avoids squaring the condition number, which matters for columns on very different scales.
    """

    n: int
    mean: np.ndarray
    factor: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of_matrix(cls, x: np.ndarray) -> "Moments":
        finite = np.where(np.isfinite(x), x, 0.0)
        mean = finite.mean(axis=0)
        return cls(
            len(x),
            mean,
            np.linalg.qr(finite - mean, mode="r"),
            x.min(axis=0),
            x.max(axis=0),
        )

    def merge(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        delta = other.mean - self.mean
        stacked = np.vstack(
            [self.factor, other.factor, np.sqrt(self.n * other.n / n) * delta]
        )
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            np.linalg.qr(stacked, mode="r"),
            low,
            high,
        )

    def take(self, indices: Sequence[int]) -> "Moments":
        indices = list(indices)
        return Moments(
            self.n,
            self.mean[indices],
            self.factor[:, indices],
            self.low[indices],
            self.high[indices],
        )

    def divided(self, divisors: np.ndarray) -> "Moments":
        return Moments(
            self.n,
            self.mean / divisors,
            self.factor / divisors,
            self.low / divisors,
            self.high / divisors,
        )

    @property
    def covariance(self) -> np.ndarray:
        """Population covariance matrix."""
        return self.factor.T @ self.factor / max(self.n, 1)

    @property
    def scale(self) -> np.ndarray:
        """Population standard deviations, with 1 for a constant column."""
        stddev = np.linalg.norm(self.factor, axis=0) / np.sqrt(max(self.n, 1))
        return np.where(stddev > 0, stddev, 1.0)

    def principal_axes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the explained variances in descending order and the principal components as unit row vectors.

        Each component's sign is chosen so that its largest absolute loading is positive.
        """
        _, singular_values, axes = np.linalg.svd(self.factor)
        max_loading_idx = np.abs(axes).round(12).argmax(axis=1)
        signs = np.sign(axes[np.arange(len(axes)), max_loading_idx])
        return (
            np.pad(
                singular_values**2 / max(self.n, 1),
                (0, len(axes) - len(singular_values)),
            ),
            axes * signs[:, None],
        )


def compute_moments(
    df: DataFrame, columns: Sequence[str], expressions: Sequence[Column] | None = None
) -> Moments:
    """Compute the moments of ``columns``, or of ``expressions`` over them. Reject non-numeric and missing values."""
    require_numeric(df, columns)
    stats = summarise(df, expressions or quote_all(columns), Moments.of_matrix)
    if stats is None:
        zeros = np.zeros(len(expressions or columns))
        return Moments(0, zeros, zeros[None], zeros, zeros)
    if not (np.isfinite(stats.low).all() and np.isfinite(stats.high).all()):
        require_complete(df, columns)
        raise InputError("The values are too large for double precision")
    varies = stats.low < stats.high
    return Moments(
        stats.n,
        np.where(varies, stats.mean, stats.low),
        stats.factor * varies,
        stats.low,
        stats.high,
    )


@dataclass
class PairMoments:
    """Moments under pairwise deletion: entry ``[i, j]`` covers column i on the rows where i and j are finite."""

    n_rows: int
    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of_matrix(cls, x: np.ndarray) -> "PairMoments":
        is_finite = np.isfinite(x)
        medians = np.array(
            [
                np.median(column[valid]) if valid.any() else 0.0
                for column, valid in zip(x.T, is_finite.T)
            ]
        )
        centred = np.where(is_finite, x - medians, 0.0)
        mask = is_finite.astype(float)
        n, sums = mask.T @ mask, centred.T @ mask
        mean = sums / np.maximum(n, 1)
        min_input = np.where(is_finite, x, np.inf).T.copy()
        max_input = np.where(is_finite, x, -np.inf).T.copy()
        low = np.column_stack(
            [
                min_input.min(axis=1, where=valid, initial=np.inf)
                for valid in is_finite.T.copy()
            ]
        )
        high = np.column_stack(
            [
                max_input.max(axis=1, where=valid, initial=-np.inf)
                for valid in is_finite.T.copy()
            ]
        )
        squares = (centred**2).T @ mask - sums * mean
        products = centred.T @ centred - sums * mean.T
        return cls(len(x), n, mean + medians[:, None], squares, products, low, high)

    def merge(self, other: "PairMoments") -> "PairMoments":
        weight = other.n / np.maximum(self.n + other.n, 1)
        delta = other.mean - self.mean
        return PairMoments(
            self.n_rows + other.n_rows,
            self.n + other.n,
            self.mean + delta * weight,
            self.squares + other.squares + self.n * weight * delta**2,
            self.products + other.products + self.n * weight * delta * delta.T,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def correlation(self, i: int, j: int) -> float | None:
        """Return the Pearson correlation, or None if either column is constant on the pairwise-complete rows."""
        if not (self.low[i, j] < self.high[i, j] and self.low[j, i] < self.high[j, i]):
            return None
        return float(
            np.clip(
                self.products[i, j]
                / np.sqrt(self.squares[i, j])
                / np.sqrt(self.squares[j, i]),
                -1,
                1,
            )
        )


def compute_pair_moments(df: DataFrame, columns: Sequence[str]) -> PairMoments:
    require_numeric(df, columns)
    stats = summarise(df, quote_all(columns), PairMoments.of_matrix)
    return stats or PairMoments.of_matrix(np.empty((0, len(columns))))
