"""L2-penalised logistic regression, solved to the exact minimiser in a small number of passes.

Each pass scans the training data, so second-order methods are worth their cost: Newton's method needs about seven
passes, whereas MLlib's first-order solver needs a hundred or more when feature scales differ widely.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, col

from fitloom.errors import InputError
from fitloom.functions.arrays import chunks, class_probabilities, expit
from fitloom.functions.expressions import linear_combination, quote
from fitloom.functions.scores import sigmoid
from fitloom.models.base import Learner, Predictor, Sample, TrainingSet
from fitloom.models.solvers import (
    LossQuery,
    Solver,
    newton,
    run_solvers,
    sum_single_output,
    truncated_newton,
    with_intercept,
)

MIN_SHARD_CELLS = 2**20


def binary_loss_sums(
    design: np.ndarray, y: np.ndarray, weights: np.ndarray, query: LossQuery
) -> list:
    """Return the summed log loss, gradient and Hessian for targets in [0, 1]."""
    logits = design @ query.point[:, 0]
    probs = expit(logits)
    return sum_single_output(
        design,
        weights,
        np.logaddexp(0, logits) - y * logits,
        probs - y,
        probs * (1 - probs),
    )


def _loss_sums(
    design: np.ndarray, y: np.ndarray, weights: np.ndarray, query: LossQuery
) -> list:
    """Return the summed log loss, gradient and the curvature requested by ``query``.

    In binary classification, only the second class has a logit.
    """
    logits = design @ query.point
    n_outputs = query.point.shape[1]
    all_probs = class_probabilities(logits)
    probs = all_probs[:, -n_outputs:]
    if query.direction is not None:
        logit_deltas = design @ query.direction
        prob_deltas = probs * (
            logit_deltas - (probs * logit_deltas).sum(axis=1, keepdims=True)
        )
        return [0.0, 0.0, design.T @ (prob_deltas * weights[:, None])]
    one_hot = (y[:, None] == np.arange(all_probs.shape[1]))[:, -n_outputs:]
    losses = np.logaddexp.reduce(
        logits, axis=1, initial=0 if n_outputs == 1 else -np.inf
    ) - (logits * one_hot).sum(1)
    sums = [weights @ losses, design.T @ ((probs - one_hot) * weights[:, None])]
    if query.curvature_side <= len(query.point):
        scaled = design * np.sqrt(weights * (probs * (1 - probs)).mean(axis=1))[:, None]
        return [
            *sums,
            (
                scaled.T @ scaled
                if query.curvature_side > 1
                else np.einsum("ij,ij->j", scaled, scaled)
            ),
        ]
    hessian = np.zeros((query.point.size, query.point.size))
    for rows in chunks(len(y), 4096):
        outer_products = (design[rows, :, None] * probs[rows, None, :]).reshape(
            -1, query.point.size
        )
        weighted = outer_products * weights[rows, None]
        hessian -= outer_products.T @ weighted
        for label in range(n_outputs):
            hessian[label::n_outputs, label::n_outputs] += (
                design[rows].T @ weighted[:, label::n_outputs]
            )
    return [*sums, hessian]


@dataclass(eq=False)
class LogisticModel(Predictor):
    """A fitted logistic regression model.

    ``coefficients`` has one column per class, or a single column for the second class in binary classification.
    """

    intercepts: np.ndarray
    coefficients: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        return class_probabilities(x @ self.coefficients + self.intercepts)

    def native_scores(self) -> Column | None:
        if len(self.intercepts) > 1:
            return None
        feature_cols = (col(quote(name)).cast("double") for name in self.features)
        probability = sigmoid(
            linear_combination(
                feature_cols, self.coefficients[:, 0], self.intercepts[0]
            )
        )
        return array(1 - probability, probability)


@dataclass(frozen=True)
class LogisticRegression(Learner):
    """Minimise the summed log loss plus ``1 / (2 c)`` times the squared coefficients of the unscaled features.

    Regardless of the feature count, Newton's method stops when the predicted relative decrease in loss falls below
    ``tolerance``. For up to ``max_newton_coefficients`` coefficients, the full Hessian is aggregated in one pass.
    Beyond that it would be too large, so each step is solved by conjugate gradients using Hessian-vector products.
    """

    c: float = 1.0
    max_newton_coefficients: int = 800
    tolerance: float = 1e-9

    def _solver(self, initial: np.ndarray) -> Solver:
        if self.c <= 0:
            raise InputError("c must be positive")
        method = (
            truncated_newton if initial.size > self.max_newton_coefficients else newton
        )
        return method(
            initial,
            np.append(np.full(len(initial) - 1, 1 / self.c), 0.0),
            self.tolerance,
        )

    def fit_many(
        self, data: TrainingSet, samples: Sequence[Sample]
    ) -> list[LogisticModel]:
        return self.fit_team([self], data, samples)[0]

    @staticmethod
    def fit_team(
        learners: Sequence["LogisticRegression"],
        data: TrainingSet,
        samples: Sequence[Sample],
    ) -> list[list[LogisticModel]]:
        """Fit every learner on every sample, sharing the same passes over the data."""
        n_classes = len(data.require_classes())
        initial = np.zeros((data.width + 1, 1 if n_classes == 2 else n_classes))

        def compute_loss(block, index, query):
            return _loss_sums(
                block.x,
                block.y,
                samples[index % len(samples)].weights(block).astype(float),
                query,
            )

        solvers = [learner._solver(initial) for learner in learners for _ in samples]
        with data.blocks(
            min_rows=max(MIN_SHARD_CELLS // (initial.size * len(solvers)), 1000)
        ) as blocks:
            # Centring changes only the intercept, and keeps it from being nearly collinear with a feature.
            # Use medians because they are robust to outliers.
            centre = (
                blocks.total(
                    lambda block: np.median(block.x, axis=0).astype(float)
                    * len(block.x)
                )
                / data.n_rows
            )
            solutions = run_solvers(
                blocks,
                solvers,
                compute_loss,
                lambda x: with_intercept(x) - np.append(centre, 0.0),
            )
        models = (
            LogisticModel(data.features, data.classes, w[-1] - centre @ w[:-1], w[:-1])
            for w in solutions
        )
        return list(map(list, batched(models, len(samples))))
