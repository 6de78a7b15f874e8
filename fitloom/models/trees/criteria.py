"""Split criteria. Each scores a node from statistics summed over its rows, stacked along an array's first axis."""

from dataclasses import dataclass, field
from typing import ClassVar

import numpy as np

TINY = 1e-300


class Criterion:
    """Base split criterion. A split's gain is the total ``purity`` of its children minus that of the parent."""

    # Rounding tolerance for gains, as a fraction of the node's purity.
    rounding: ClassVar[float] = 1e-13
    # Whether the impurity is a sum of squared distances from the mean.
    is_quadratic: ClassVar[bool] = False
    # Whether a node's sums alone can determine that it is impure.
    shows_mixing: ClassVar[bool] = False

    def size(self, sums: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def purity(self, sums: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def gain(
        self,
        left: np.ndarray,
        right: np.ndarray,
        n_left: np.ndarray,
        n_right: np.ndarray,
    ) -> np.ndarray:
        return self.purity(left) + self.purity(right) - self.purity(left + right)

    def noise(self, sums: np.ndarray) -> np.ndarray:
        """Return the per-node tolerance below which a gain is indistinguishable from rounding error."""
        return self.rounding * np.abs(self.purity(sums))

    def ceiling(
        self,
        before: np.ndarray,
        inside: np.ndarray,
        after: np.ndarray,
        max_purity: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the gain of any split among the rows summed in ``inside``.

        ``max_purity`` is their purity with one leaf per row, which no split can exceed. For a quadratic criterion,
        their cumulative sum also stays near the line between its endpoints. The gain is convex in that sum, so it
        cannot be much higher than the larger of the two endpoint gains.
        """

        def clipped_gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.maximum(
                self.gain(left, right, self.size(left), self.size(right)), 0
            )

        def edge_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            leverage = sum(
                1 / np.maximum(self.size(side), 1e-100) for side in (left, right)
            )
            return (
                np.sqrt(clipped_gain(left, right))
                + np.sqrt(self.size(inside) * impurity * leverage) / 2
            ) ** 2

        impurity = np.maximum(max_purity - self.purity(inside), 0) + 1e-13 * np.abs(
            max_purity
        )
        max_gain = (
            clipped_gain(before, inside)
            + clipped_gain(before + inside, after)
            + impurity
        )
        if not self.is_quadratic:
            return max_gain
        return np.minimum(
            max_gain,
            np.maximum(
                edge_bound(before, inside + after), edge_bound(before + inside, after)
            ),
        )


class _ClassificationCriterion(Criterion):
    """Base classification criterion, whose sums are the total weight of each class."""

    shows_mixing = True

    def amounts(
        self, y: np.ndarray, weights: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray | None]:
        """Return each row's contributions and, for per-class sums, the label that selects which sum to add to."""
        return [weights], y

    def size(self, sums: np.ndarray) -> np.ndarray:
        return sums.sum(axis=0)

    def is_mixed(self, sums: np.ndarray) -> np.ndarray:
        return (sums > 0).sum(axis=0) > 1

    def remainder(self, total: np.ndarray, subtotal: np.ndarray) -> np.ndarray:
        """Subtract ``subtotal`` from ``total``, zeroing out rounding error where no rows remain."""
        difference = total - subtotal
        return difference * (difference > 1e-12 * total)

    def value(self, sums: np.ndarray) -> np.ndarray:
        """Return the predicted class probabilities, one row per node."""
        size = self.size(sums)
        return np.where(size > 0, sums / np.maximum(size, TINY), 1 / len(sums)).T


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("k...,k...->...", a, b)


class Gini(_ClassificationCriterion):
    is_quadratic = True

    def purity(self, sums: np.ndarray) -> np.ndarray:
        return _dot(sums, sums) / np.maximum(self.size(sums), TINY)

    def row_purity(self, y: np.ndarray) -> np.ndarray | float:
        return 1.0

    def gain(
        self,
        left: np.ndarray,
        right: np.ndarray,
        n_left: np.ndarray,
        n_right: np.ndarray,
    ) -> np.ndarray:
        scaled_diff = left * n_right
        scaled_diff -= right * n_left
        return _dot(scaled_diff, scaled_diff) / np.maximum(
            n_left * n_right * (n_left + n_right), 1e-150
        )


class ClassWeights(Gini):
    """Gini criterion whose nodes store class weights instead of probabilities."""

    def value(self, sums: np.ndarray) -> np.ndarray:
        return sums.T


class Entropy(_ClassificationCriterion):
    def purity(self, sums: np.ndarray) -> np.ndarray:
        return _dot(
            sums, np.log(np.maximum(sums, TINY) / np.maximum(self.size(sums), TINY))
        )

    def row_purity(self, y: np.ndarray) -> np.ndarray | float:
        return 0.0


@dataclass(frozen=True)
class _RegressionCriterion(Criterion):
    """Base regression criterion, whose sums are the weighted row count and weighted target sum.

    ``origin`` is subtracted from the targets so that a large common offset does not reduce the precision of the gains.
    """

    origin: float = field(default=0.0, kw_only=True)

    def amounts(
        self, y: np.ndarray, weights: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray | None]:
        return [weights, weights * (y - self.origin)], None

    def size(self, sums: np.ndarray) -> np.ndarray:
        return sums[0]

    def is_mixed(self, sums: np.ndarray) -> np.ndarray:
        """Return whether each node may be impure; the sums alone cannot confirm it."""
        return self.size(sums) > 1

    def remainder(self, total: np.ndarray, subtotal: np.ndarray) -> np.ndarray:
        difference = total - subtotal
        return difference * (difference[0] > 0)

    def value(self, sums: np.ndarray) -> np.ndarray:
        return self.origin + (np.maximum(sums[1], 0) / np.maximum(sums[0], 1))[:, None]


class SquaredError(_RegressionCriterion):
    rounding = 1e-22
    is_quadratic = True

    def purity(self, sums: np.ndarray) -> np.ndarray:
        return sums[1] ** 2 / np.maximum(sums[0], 1)

    def row_purity(self, y: np.ndarray) -> np.ndarray | float:
        return (y - self.origin) ** 2

    def gain(
        self,
        left: np.ndarray,
        right: np.ndarray,
        n_left: np.ndarray,
        n_right: np.ndarray,
    ) -> np.ndarray:
        """Compute the gain from the difference of means, avoiding the cancellation error of subtracting purities."""
        mean_diff = left[1] / np.maximum(n_left, 1) - right[1] / np.maximum(n_right, 1)
        return (
            mean_diff * mean_diff * (n_left * n_right / np.maximum(n_left + n_right, 1))
        )


class Poisson(_RegressionCriterion):
    def purity(self, sums: np.ndarray) -> np.ndarray:
        return sums[1] * np.log(np.maximum(sums[1], TINY) / np.maximum(sums[0], 1))

    def row_purity(self, y: np.ndarray) -> np.ndarray | float:
        return y * np.log(np.maximum(y, TINY))


@dataclass(frozen=True, eq=False)
class AbsoluteError(_RegressionCriterion):
    """Absolute error criterion. Deviations from a median cannot be derived from sums, so it has its own split searches.

    The search for large nodes starts from the target bins defined by ``edges``. Leaf medians are computed from the
    rows after the tree is grown.
    """

    edges: np.ndarray

    def value(self, sums: np.ndarray) -> np.ndarray:
        return np.full((sums.shape[1], 1), self.origin)


def deviations_and_medians(
    y: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    """Return the total absolute deviation from the median, and the lower median, for each range of weighted values.

    Uses a wavelet matrix (Claude and Navarro, 2012): values are partitioned by successive bits of their rank, and each
    range is narrowed to the partition that contains its median.
    """

    def prefix_sums(values: np.ndarray) -> np.ndarray:
        return np.append(0, np.cumsum(values))

    def range_sums(values: np.ndarray) -> np.ndarray:
        sums = prefix_sums(values)
        return sums[ends] - sums[starts]

    distinct, ranks = np.unique(y, return_inverse=True)
    shifted = distinct - distinct[0]
    deviations = range_sums(weights * shifted[ranks])
    remaining_weight = range_sums(weights) / 2
    for bit in reversed(range((len(distinct) - 1).bit_length())):
        is_low = ranks >> bit & 1 == 0
        low_weight, n_low = range_sums(weights * is_low), prefix_sums(is_low)
        median_is_high = remaining_weight > low_weight
        deviations -= 2 * median_is_high * range_sums(weights * shifted[ranks] * is_low)
        remaining_weight -= median_is_high * low_weight
        starts, ends = (
            np.where(median_is_high, n_low[-1] + pos - n_low[pos], n_low[pos])
            for pos in (starts, ends)
        )
        order = np.argsort(~is_low, kind="stable")
        ranks, weights = ranks[order], weights[order]
    median_ranks = ranks.take(starts, mode="clip")
    return (
        deviations - 2 * remaining_weight * shifted[median_ranks],
        distinct[median_ranks],
    )


@dataclass(frozen=True)
class NewtonStep(_RegressionCriterion):
    """Boosting criterion whose sums are the row count, gradient G and Hessian H. Leaf values are damped Newton steps.

    Splits maximise G^2 / (H + l2) if ``second_order``, and otherwise fit the gradient by squared error.
    """

    rounding = 1e-12

    rate: float
    l2: float
    second_order: bool

    def _curvature(self, sums: np.ndarray) -> np.ndarray:
        return np.maximum(sums[2] + self.l2, 1e-3)

    def purity(self, sums: np.ndarray) -> np.ndarray:
        return sums[1] ** 2 / (
            self._curvature(sums) if self.second_order else np.maximum(sums[0], 1)
        )

    def value(self, sums: np.ndarray) -> np.ndarray:
        return (-self.rate * sums[1] / self._curvature(sums))[:, None]


CLASS_CRITERIA = {"gini": Gini(), "entropy": Entropy(), "log_loss": Entropy()}
# Friedman's improvement score ranks a node's splits in the same order as squared error.
VALUE_CRITERIA = ("squared_error", "friedman_mse", "absolute_error", "poisson")
