"""Outlier rules. Fitting computes the thresholds, which are applied as a filter that can be pushed down to the scan."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, isnan, lit, stddev_pop, when

from fitloom.cluster import checkpoint
from fitloom.clustering.density import DBSCAN
from fitloom.errors import InputError
from fitloom.functions.arrays import assemble_vector
from fitloom.functions.expressions import all_of, linear_combination, quote, quote_all
from fitloom.operators.moments import compute_moments
from fitloom.operators.quantiles import (
    column_quantiles,
    exact,
    quantiles,
    column_order_statistics,
    lookup_order_statistics,
)
from fitloom.operators.validation import (
    aggregate_with_validation,
    require_complete,
    require_numeric,
)
from fitloom.stages import ROW_KEY, Fitted, Step

# Upper quartile of the standard normal distribution, used to rescale a MAD to a standard deviation.
NORMAL_QUARTILE = 0.6745


@dataclass(eq=False)
class BoundsFilter(Fitted):
    """Keep rows whose values are within each column's inclusive lower and upper bounds."""

    bounds: dict[str, Sequence[float]]
    drops_rows = True

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_numeric(dataset, list(self.bounds))
        return dataset.filter(
            all_of(
                col(quote(name)).between(low, high)
                for name, (low, high) in self.bounds.items()
            )
        )


@dataclass(eq=False)
class DeviationFilter(Fitted):
    """Keep rows where ``factor * |x - centre|`` is at most the limit in each column."""

    centres: dict[str, float]
    limits: dict[str, float]
    factor: float = 1.0
    drops_rows = True

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_numeric(dataset, list(self.limits))
        predicates = (
            F.abs(col(quote(name)).cast("double") - self.centres[name]) * self.factor
            <= limit
            for name, limit in self.limits.items()
        )
        return dataset.filter(all_of(predicates))


@dataclass(eq=False)
class ZScoreRule(Step):
    """Drop rows more than ``threshold`` population standard deviations from the mean in any column."""

    columns: Sequence[str]
    threshold: float = 3.0

    def _fit(self, dataset: DataFrame) -> DeviationFilter:
        def stddev_or_zero(column: Column) -> Column:
            return when(F.min(column) < F.max(column), stddev_pop(column)).otherwise(
                0.0
            )

        stats = aggregate_with_validation(
            dataset, self.columns, mean=avg, spread=stddev_or_zero
        )
        limits = {
            name: self.threshold * std
            for name, std in zip(self.columns, stats.spread.tolist())
            if std > 0
        }
        return DeviationFilter(dict(zip(self.columns, stats.mean.tolist())), limits)


@dataclass(eq=False)
class ModifiedZScoreRule(Step):
    """Drop rows whose absolute modified z-score exceeds ``threshold`` in any column (Iglewicz and Hoaglin, 1993).

    The score uses the exact median and median absolute deviation (MAD). If a column's MAD is 0, every row that
    differs from the median is dropped, unless ``skip_flat_columns`` is set.
    """

    columns: Sequence[str]
    threshold: float = 3.0
    skip_flat_columns: bool = False

    def _fit(self, dataset: DataFrame) -> DeviationFilter:
        medians = {
            name: median
            for name, (median,) in column_quantiles(
                dataset, self.columns, [0.5]
            ).items()
        }
        abs_deviations = [
            F.abs(col(quote(name)).cast("double") - median)
            for name, median in medians.items()
        ]
        limits = {
            name: self.threshold * mad
            for name, (mad,) in zip(medians, quantiles(dataset, abs_deviations, [0.5]))
            if mad or not self.skip_flat_columns
        }
        return DeviationFilter(medians, limits, NORMAL_QUARTILE)


@dataclass(eq=False)
class InterquartileRule(Step):
    """Drop rows outside the IQR fences. Each column is fitted on the rows that pass the previous columns' fences."""

    columns: Sequence[str]
    whisker: float = 1.5

    def _fit(self, dataset: DataFrame) -> BoundsFilter:
        require_numeric(dataset, self.columns)
        iqr_filter = BoundsFilter({})
        numeric_df = checkpoint(dataset.select(quote_all(self.columns)))
        for name in self.columns:
            to_validate = () if iqr_filter.bounds else self.columns
            (stats,) = lookup_order_statistics(
                iqr_filter.transform(numeric_df),
                [quote(name)],
                [0.25, 0.75],
                complete=to_validate,
            )
            if not stats.n:
                break
            q1 = stats.quantile(0.25)
            q3 = stats.quantile(0.75)
            iqr_filter.bounds[name] = [
                q1 - self.whisker * (q3 - q1),
                q3 + self.whisker * (q3 - q1),
            ]
        return iqr_filter


@dataclass(eq=False)
class PercentileRule(Step):
    """Drop rows with any value outside two exact quantiles, computed per column or, if ``pooled``, across columns."""

    columns: Sequence[str]
    lower: float = 0.05
    upper: float = 0.95
    pooled: bool = False

    def _fit(self, dataset: DataFrame) -> BoundsFilter:
        probabilities = [self.lower, self.upper]
        if not self.pooled:
            return BoundsFilter(column_quantiles(dataset, self.columns, probabilities))
        require_complete(dataset, self.columns)
        pooled_df = dataset.select(
            explode(assemble_vector(dataset, self.columns)).alias("cell")
        )
        pooled_bounds = column_quantiles(pooled_df, ["cell"], probabilities)
        return BoundsFilter(
            dict.fromkeys(self.columns, pooled_bounds["cell"]) if pooled_bounds else {}
        )


@dataclass(eq=False)
class Clipping(Fitted):
    """Clip each column to its bounds, preserving its data type."""

    bounds: dict[str, Sequence[float]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_numeric(dataset, list(self.bounds))

        def clip_column(name: str) -> Column:
            column = col(quote(name))
            low, high = (
                lit(bound).cast(dataset.schema[name].dataType)
                for bound in self.bounds[name]
            )
            return (
                when(column < low, low)
                .when((column > high) & ~isnan(column), high)
                .otherwise(column)
            )

        return dataset.withColumns({name: clip_column(name) for name in self.bounds})


@dataclass(eq=False)
class Winsorizer(Step):
    """Clip the ``lower`` and ``upper`` tail fractions of each column to the nearest remaining value."""

    columns: Sequence[str]
    lower: float = 0.15
    upper: float = 0.20

    def _fit(self, dataset: DataFrame) -> Clipping:
        lower = exact(self.lower)
        upper = exact(self.upper)
        if min(lower, upper) < 0 or lower + upper >= 1:
            raise InputError(
                "The clipped shares cannot be negative and must leave some rows"
            )
        bounds = {
            name: [
                stats.at(math.floor(lower * stats.n)),
                stats.at(stats.n - math.floor(upper * stats.n) - 1),
            ]
            for name, stats in column_order_statistics(
                dataset, self.columns, [lower, 1 - upper]
            ).items()
        }
        return Clipping(bounds)


@dataclass(eq=False)
class ResidualFilter(Fitted):
    """Keep rows whose absolute residuals (centred values times ``projection``) are within each column's limit."""

    columns: list[str]
    means: list[float]
    projection: np.ndarray
    limits: Sequence[float] = ()
    drops_rows = True

    def residuals(self) -> list[Column]:
        centred = [
            col(quote(name)).cast("double") - mean
            for name, mean in zip(self.columns, self.means)
        ]
        return [
            F.abs(linear_combination(centred, weights)) for weights in self.projection
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_numeric(dataset, self.columns)
        predicates = (
            residual <= limit for residual, limit in zip(self.residuals(), self.limits)
        )
        return dataset.filter(all_of(predicates))


@dataclass(eq=False)
class ResidualRule(Step):
    """Drop rows with a large PCA reconstruction error, using the leading components of the unscaled columns."""

    columns: Sequence[str]
    n_components: int = 3
    threshold: float = 2.0

    def _fit(self, dataset: DataFrame) -> ResidualFilter:
        if len(self.columns) < self.n_components:
            raise InputError(
                f"{self.n_components} components need at least as many columns"
            )
        stats = compute_moments(dataset, self.columns)
        variances, axes = stats.principal_axes()
        # Exclude zero-variance components: they contain only rounding noise, which must not flag outliers.
        minor_axes = axes[self.n_components :][
            variances[self.n_components :] > 1e-26 * variances[0]
        ]
        model = ResidualFilter(
            list(self.columns),
            stats.mean.tolist(),
            (minor_axes * (stats.low < stats.high)).T @ minor_axes,
        )
        stddevs = dataset.agg(*map(stddev_pop, model.residuals())).first()
        model.limits = [self.threshold * (std or 0.0) for std in stddevs]
        return model


@dataclass(eq=False)
class DensityRule(Fitted):
    """Drop noise rows, which are neither core points nor neighbours of one. See ``DBSCAN`` for the terminology."""

    columns: Sequence[str]
    radius: float = 0.4
    min_neighbours: int = 5
    key: str = ROW_KEY
    drops_rows = True

    def _transform(self, dataset: DataFrame) -> DataFrame:
        dbscan = DBSCAN(
            dataset, self.columns, self.radius, self.min_neighbours, self.key
        )
        return dbscan.without_noise().drop("is_core")
