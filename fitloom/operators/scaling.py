"""Feature scalers. Fitting computes a few summary statistics per column; transforming is a projection.

MLlib's scalers are not used: they use the sample standard deviation, approximate the quartiles, map a constant
column to 0.5 and require the columns to be assembled into vectors.
"""

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    expm1,
    lit,
    log1p,
    signum,
    stddev_pop,
    when,
)

from fitloom.errors import ConvergenceWarning, require_choice
from fitloom.functions.arrays import apply_matrix_udf, assemble_vector
from fitloom.functions.expressions import quote
from fitloom.operators.moments import summarise
from fitloom.operators.quantiles import column_quantiles, evenly_spaced_quantiles
from fitloom.operators.validation import aggregate_with_validation, require_numeric
from fitloom.stages import Fitted, Step

LINEAR_MODES = ("standard", "min_max", "max_abs")


@dataclass(eq=False)
class LinearScaling(Fitted):
    """Replace each column with ``(x - centre) / divisor``."""

    columns: list[str]
    centres: list[float]
    divisors: list[float]

    @classmethod
    def of(
        cls, columns: Sequence[str], centres: np.ndarray, divisors: np.ndarray
    ) -> "LinearScaling":
        """Build a scaling from arrays, replacing zero or NaN divisors with 1."""
        return cls(
            list(columns),
            np.nan_to_num(centres).tolist(),
            np.where(divisors > 0, divisors, 1.0).tolist(),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_numeric(dataset, self.columns)
        scaled_cols = {
            name: (col(quote(name)).cast("double") - centre) / divisor
            for name, centre, divisor in zip(self.columns, self.centres, self.divisors)
        }
        return dataset.withColumns(scaled_cols)


def fit_linear_scalings(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, LinearScaling]:
    """Fit a scaling for each of ``LINEAR_MODES`` in a single scan."""
    stats = aggregate_with_validation(
        df, columns, low=F.min, high=F.max, mean=avg, spread=stddev_pop
    )
    has_variance = stats.low < stats.high
    return {
        "standard": LinearScaling.of(
            columns,
            np.where(has_variance, stats.mean, stats.low),
            stats.spread * has_variance,
        ),
        "min_max": LinearScaling.of(columns, stats.low, stats.high - stats.low),
        "max_abs": LinearScaling.of(
            columns, np.zeros(len(columns)), np.maximum(-stats.low, stats.high)
        ),
    }


@dataclass(eq=False)
class LinearScaler(Step):
    """Apply ``standard`` (z-score with population standard deviation), ``min_max`` or ``max_abs`` scaling."""

    columns: Sequence[str]
    mode: str = "standard"

    def _fit(self, dataset: DataFrame) -> LinearScaling:
        mode = require_choice("scaling mode", self.mode, LINEAR_MODES)
        return fit_linear_scalings(dataset, self.columns)[mode]


@dataclass(eq=False)
class RobustScaler(Step):
    """Scale using the exact median and interquartile range, which are robust to outliers."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> LinearScaling:
        quartiles = column_quantiles(dataset, self.columns, [0.25, 0.5, 0.75])
        lower, median, upper = np.reshape(
            [quartiles.get(name, [0.0] * 3) for name in self.columns], (-1, 3)
        ).T
        return LinearScaling.of(self.columns, median, upper - lower)


def _yeo_johnson(log_abs: Column, is_negative: Column, exponent: float) -> Column:
    """Compute the Yeo-Johnson transform of ``x`` from its sign and ``log_abs = ln(1 + |x|)``."""

    def apply_box_cox(power: float) -> Column:
        return expm1(power * log_abs) / power if power else log_abs

    return when(is_negative, -apply_box_cox(2 - exponent)).otherwise(
        apply_box_cox(exponent)
    )


@dataclass(eq=False)
class PowerScaling(Fitted):
    """Apply the Yeo-Johnson transform with one exponent per column, then standardise.

    A single-sign column is transformed relative to its ``pivot``, the mean of ``sign(x) ln(1 + |x|)``. This
    only shifts and scales the result, but avoids precision loss for large values with a negative exponent.
    """

    columns: list[str]
    exponents: list[float]
    pivots: list[float]
    standardise: LinearScaling | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_numeric(dataset, self.columns)
        expressions = map(self._powered, self.columns, self.exponents, self.pivots)
        transformed_df = dataset.withColumns(dict(zip(self.columns, expressions)))
        return (
            self.standardise.transform(transformed_df)
            if self.standardise
            else transformed_df
        )

    @staticmethod
    def _powered(column: str, exponent: float, pivot: float) -> Column:
        x = col(quote(column)).cast("double")
        log_abs, is_negative = log1p(F.abs(x)), x < 0
        same_sign_expr = _yeo_johnson(log_abs - abs(pivot), is_negative, exponent)
        if pivot == 0:
            return same_sign_expr
        # Unseen values may have the opposite sign; apply the same shift and scale to them.
        offset = _yeo_johnson(lit(-abs(pivot)), lit(pivot < 0), exponent)
        scale = exp(lit(-abs(pivot) * (2 - exponent if pivot < 0 else exponent)))
        opposite_sign_expr = offset + scale * _yeo_johnson(
            log_abs, is_negative, exponent
        )
        return when(is_negative == (pivot < 0), same_sign_expr).otherwise(
            opposite_sign_expr
        )


@dataclass
class _Spreads:
    """The mean and sum of squared deviations for each column and candidate exponent."""

    n: int
    means: np.ndarray
    squares: np.ndarray

    @np.errstate(all="ignore")
    def merge(self, other: "_Spreads") -> "_Spreads":
        weight = other.n / (self.n + other.n)
        delta = other.means - self.means
        sum_squares = self.squares + other.squares + self.n * weight * delta**2
        return _Spreads(self.n + other.n, self.means + weight * delta, sum_squares)

    @property
    def log_variances(self) -> np.ndarray:
        """Log variances, set to infinity to exclude exponents that are too extreme for double precision."""
        return np.log(
            self.squares / self.n,
            where=self.squares > 0,
            out=np.full(self.squares.shape, np.inf),
        )


@np.errstate(all="ignore")
def _compute_spreads(grids: np.ndarray, pivots: np.ndarray, x: np.ndarray) -> _Spreads:
    means, sum_squares = np.empty((2, *grids.shape))
    for col_idx, (column, grid) in enumerate(zip(x.T, grids[:, :, None])):
        values, counts = np.unique(column, return_counts=True)
        centred_logs = np.log1p(np.abs(values)) - abs(pivots[col_idx])
        powers = np.where(values < 0, 2 - grid, grid)
        transformed = np.where(
            powers == 0, centred_logs, np.expm1(powers * centred_logs) / powers
        ) * np.where(values < 0, -1, 1)
        means[col_idx] = transformed @ counts / len(x)
        sum_squares[col_idx] = (transformed - means[col_idx, :, None]) ** 2 @ counts
    return _Spreads(len(x), means, sum_squares)


@dataclass(eq=False)
class PowerScaler(Step):
    """Make columns approximately normal using maximum-likelihood Yeo-Johnson exponents.

    The log-likelihood is concave, so each scan evaluates a grid of exponents for all columns and the next refines
    the grid around the best one. Parabolic interpolation on the best point and its neighbours gives the result.
    """

    columns: Sequence[str]
    finest_step: float = 0.03
    half_grid: int = 6
    max_scans: int = 40

    def _fit(self, dataset: DataFrame) -> PowerScaling:
        stats = aggregate_with_validation(
            dataset,
            self.columns,
            low=F.min,
            high=F.max,
            log=lambda x: avg(signum(x) * log1p(F.abs(x))),
        )
        pivots = np.where((stats.low >= 0) | (stats.high < 0), stats.log, 0.0)
        non_constant_indices = np.flatnonzero(stats.low < stats.high).tolist()
        exponents = self._best_exponents(
            dataset, non_constant_indices, stats.log, pivots
        )
        scaling = PowerScaling(list(self.columns), exponents.tolist(), pivots.tolist())
        return replace(
            scaling,
            standardise=LinearScaler(self.columns).fit(scaling.transform(dataset)),
        )

    def _best_exponents(
        self,
        df: DataFrame,
        indices: list[int],
        mean_logs: np.ndarray,
        pivots: np.ndarray,
    ) -> np.ndarray:
        """Grid-search the exponents of the columns at ``indices``. Other columns keep an exponent of 1."""
        exponents = np.ones(len(self.columns))
        steps = np.ones(len(self.columns))
        offsets = np.arange(-self.half_grid, self.half_grid + 1)
        unconverged = list(indices)
        for _ in range(self.max_scans):
            if not unconverged:
                return exponents
            grids = exponents[unconverged, None] + steps[unconverged, None] * offsets
            quoted_cols = [quote(self.columns[col_idx]) for col_idx in unconverged]
            stats = summarise(
                df, quoted_cols, partial(_compute_spreads, grids, pivots[unconverged])
            )
            for col_idx, grid, log_variances in zip(
                list(unconverged), grids, stats.log_variances
            ):
                log_likelihoods = (
                    grid * (mean_logs[col_idx] - pivots[col_idx]) - log_variances / 2
                )
                best_idx = int(log_likelihoods.argmax())
                exponents[col_idx] = grid[best_idx]
                if best_idx in (0, len(grid) - 1):
                    steps[col_idx] *= 2
                elif steps[col_idx] > self.finest_step:
                    steps[col_idx] /= self.half_grid
                else:
                    exponents[col_idx] += steps[col_idx] * _parabola_peak(
                        *log_likelihoods[best_idx - 1 : best_idx + 2]
                    )
                    unconverged.remove(col_idx)
        warnings.warn(
            "The search for power exponents did not settle",
            ConvergenceWarning,
            stacklevel=2,
        )
        return exponents


def _parabola_peak(left: float, middle: float, right: float) -> float:
    """Return the peak position of the parabola through three evenly spaced points, in steps from the middle one."""
    curvature = left - 2 * middle + right
    return (left - right) / (2 * curvature) if -math.inf < curvature < 0 else 0.0


def _quantile_levels(landmarks: np.ndarray, column: np.ndarray) -> np.ndarray:
    x, last_idx = column[:, 0], len(landmarks) - 1
    if last_idx < 1:
        return np.zeros(len(x))
    left_idx = np.searchsorted(landmarks, x, "left")
    right_idx = np.searchsorted(landmarks, x, "right")
    bin_idx = np.clip(left_idx - 1, 0, last_idx - 1)
    bin_width = landmarks[bin_idx + 1] - landmarks[bin_idx]
    interpolated = bin_idx + (x - landmarks[bin_idx]) / np.where(
        bin_width > 0, bin_width, 1.0
    )
    level = (
        np.where(right_idx > left_idx, (left_idx + right_idx - 1) / 2, interpolated)
        / last_idx
    )
    return np.select([x <= landmarks[0], x >= landmarks[-1]], [0.0, 1.0], level)


@dataclass(eq=False)
class QuantileScaling(Fitted):
    """Map values to [0, 1] by interpolating between fitted quantiles (``landmarks``). Ties use their average level."""

    landmarks: dict[str, list[float]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_numeric(dataset, list(self.landmarks))
        scaled_cols = {
            name: apply_matrix_udf(
                partial(_quantile_levels, np.array(quantiles)),
                assemble_vector(dataset, [name]),
                "double",
            )
            for name, quantiles in self.landmarks.items()
        }
        return dataset.withColumns(scaled_cols)


@dataclass(eq=False)
class QuantileScaler(Step):
    """Map columns to a uniform distribution using up to ``n_landmarks`` exact, evenly spaced quantiles."""

    columns: Sequence[str]
    n_landmarks: int = 1000

    def _fit(self, dataset: DataFrame) -> QuantileScaling:
        n_rows = aggregate_with_validation(dataset, self.columns).n_rows
        values = [col(quote(name)).cast("double") for name in self.columns]
        quantiles = evenly_spaced_quantiles(
            dataset, values, n_rows, min(self.n_landmarks, n_rows)
        )
        return QuantileScaling(dict(zip(self.columns, quantiles)))
