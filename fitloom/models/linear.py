"""Least squares, polynomial and elastic net regression, solved from moments computed in a single scan."""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col

from fitloom.cluster import map_concurrently
from fitloom.errors import ConvergenceWarning, InputError
from fitloom.functions.expressions import linear_combination, quote
from fitloom.models.base import Learner, Predictor, Sample, TrainingSet
from fitloom.operators.encoding import polynomial_terms
from fitloom.operators.moments import Moments, compute_moments

RANK_TOLERANCE = 1e-11
MAX_SWEEPS = 100_000


def solve_least_squares(moments: Moments) -> tuple[np.ndarray, bool]:
    """Regress the last column on the others, returning the coefficients and whether they are unique.

    If the system is rank-deficient, return the minimum-norm solution.
    """
    x = moments.factor[:, :-1]
    y = moments.factor[:, -1]
    scale = moments.scale[:-1]
    u, singular_values, vt = np.linalg.svd(x / scale)
    rank = int(
        (singular_values > RANK_TOLERANCE * singular_values.max(initial=0)).sum()
    )
    coefficients = vt[:rank].T @ (u[:, :rank].T @ y / singular_values[:rank]) / scale
    if rank < x.shape[1]:
        null_basis, _ = np.linalg.qr((vt[rank:] / scale).T)
        coefficients = np.where(
            x.any(axis=0),
            coefficients - null_basis @ (null_basis.T @ coefficients),
            0.0,
        )
    return coefficients, rank == x.shape[1]


def solve_elastic_net(moments: Moments, l1: float, l2: float) -> np.ndarray:
    """Minimise half the mean squared error + ``l1`` * sum|w| + ``l2`` * sum(w^2)/2 by coordinate descent."""
    covariance = moments.covariance
    gram = covariance[:-1, :-1]
    target_cov = covariance[:-1, -1]
    stddevs = np.sqrt(gram.diagonal())
    weights = np.zeros(len(target_cov))
    for _ in range(MAX_SWEEPS):
        prev_weights = weights.copy()
        for column in np.flatnonzero(stddevs):
            rho = (
                target_cov[column]
                - gram[column] @ weights
                + gram[column, column] * weights[column]
            )
            weights[column] = (
                0.0
                if abs(rho) <= l1
                else (rho - np.copysign(l1, rho)) / (gram[column, column] + l2)
            )
        if (np.abs(weights - prev_weights) * stddevs).max() <= 1e-13 * np.sqrt(
            covariance[-1, -1]
        ):
            return weights
    warnings.warn("The elastic net did not settle", ConvergenceWarning, stacklevel=2)
    return weights


@dataclass(eq=False)
class LinearModel(Predictor):
    """A fitted linear model with an intercept and one coefficient per polynomial term up to ``degree``."""

    degree: int
    intercept: float
    coefficients: list[float]
    is_unique: bool = True

    @property
    def terms(self) -> dict[str, Column]:
        return polynomial_terms(self.features, self.degree)

    def native_scores(self) -> Column:
        return linear_combination(
            self.terms.values(), self.coefficients, self.intercept
        )

    def predict(self, x: np.ndarray) -> np.ndarray:
        degrees = range(1, self.degree + 1)
        terms = [
            list(term)
            for degree in degrees
            for term in combinations_with_replacement(range(x.shape[1]), degree)
        ]
        return (
            np.column_stack([x[:, term].prod(axis=1) for term in terms])
            @ self.coefficients
            + self.intercept
        )


@dataclass(frozen=True)
class LinearRegression(Learner):
    """Linear regression on unscaled polynomial features.

    A positive ``alpha`` adds an elastic net penalty, which reduces to the lasso when ``l1_ratio`` is 1.
    """

    alpha: float = 0.0
    l1_ratio: float = 0.5
    degree: int = 1

    def __post_init__(self):
        if self.alpha < 0 or not 0 <= self.l1_ratio <= 1:
            raise InputError(
                "alpha cannot be negative, and l1_ratio must lie between 0 and 1"
            )

    def moments_of(self, data: TrainingSet, sample: Sample = Sample()) -> Moments:
        if data.classes is not None:
            raise InputError("Linear regression does not classify")
        data.require_plain_features()
        columns = [
            *polynomial_terms(data.features, self.degree).values(),
            col(quote(data.target)),
        ]
        return compute_moments(
            data.rows_of(sample), [*data.features, data.target], columns
        )

    def solve(self, moments: Moments, features: Sequence[str]) -> LinearModel:
        """Fit a model from precomputed moments, which can be reused for other penalties without another scan."""
        if self.alpha:
            weights = solve_elastic_net(
                moments, self.alpha * self.l1_ratio, self.alpha * (1 - self.l1_ratio)
            )
            is_unique = True
        else:
            weights, is_unique = solve_least_squares(moments)
        intercept = float(moments.mean[-1] - moments.mean[:-1] @ weights)
        return LinearModel(
            list(features), None, self.degree, intercept, weights.tolist(), is_unique
        )

    def fit_many(
        self, data: TrainingSet, samples: Sequence[Sample]
    ) -> list[LinearModel]:
        sample_moments = map_concurrently(
            data.spark, lambda sample: self.moments_of(data, sample), samples
        )
        return [self.solve(moments, data.features) for moments in sample_moments]
