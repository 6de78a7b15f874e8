"""Solvers that minimise penalised losses summed over cached rows.

A solver is a generator that yields the point to evaluate and receives the aggregated loss and derivatives. This lets
multiple problems, such as cross-validation folds, share the same Spark pass.
"""

import warnings
from collections.abc import Callable, Generator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np

from fitloom.errors import ConvergenceWarning
from fitloom.functions.arrays import chunks
from fitloom.models.blocks import Block, Blocks, add

MAX_STEPS = 500
MAX_CURVATURE_SIDE = 2048
MIN_STEP_SIZE = 1e-10
CHUNK_CELLS = 2**18
MIN_CHUNK_ROWS = 1024


class LossQuery(NamedTuple):
    """A loss evaluation request: the coefficients (one column per output), curvature type and smoothing width.

    Set ``curvature_side`` to ``point.size`` for the full Hessian, ``len(point)`` for one matrix shared by all outputs,
    or 1 for that matrix's diagonal. If ``direction`` is set, only the Hessian-vector product is needed, and it is
    returned as the curvature.
    """

    point: np.ndarray
    curvature_side: int
    smoothing: float = 0.0
    direction: np.ndarray | None = None


Solver = Generator[LossQuery, Sequence, np.ndarray]


def _evaluate_objective(query: LossQuery, penalty: np.ndarray):
    """Request the summed loss, gradient and curvature, then add the L2 penalty to the loss and gradient.

    ``penalty`` holds one regularisation strength per row of coefficients.
    """
    value, gradient, curvature = yield query
    penalty_gradient = penalty[:, None] * query.point
    return (
        value + np.vdot(penalty_gradient, query.point) / 2,
        gradient + penalty_gradient,
        curvature,
    )


def _line_search(
    query: LossQuery, step: np.ndarray, value: float, slope: float, penalty: np.ndarray
):
    """Run an Armijo backtracking line search and return the new point with its loss, gradient and curvature."""
    alpha = 1.0
    while True:
        trial = query._replace(point=query.point + alpha * step)
        result = yield from _evaluate_objective(trial, penalty)
        if result[0] <= value + 1e-4 * alpha * slope or alpha < MIN_STEP_SIZE:
            return trial.point, *result
        alpha *= np.clip(
            np.nan_to_num(-slope * alpha / (2 * (result[0] - value - slope * alpha))),
            0.1,
            0.5,
        )


def _invert_curvature(curvature: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Invert the penalised curvature matrix, adding a small ridge to keep it nonsingular where the loss is flat."""
    return np.linalg.inv(
        curvature + np.diag(penalty + 1e-11 * (1 + curvature.diagonal()))
    )


def newton(
    point: np.ndarray, penalty: np.ndarray, tolerance: float, smoothing: float = 0.0
) -> Solver:
    """Minimise with damped Newton steps, using the full Hessian of the coefficients flattened in row-major order.

    Stop when the predicted relative decrease in loss falls below ``tolerance``, or rounding error prevents progress.
    """
    value, gradient, hessian = yield from _evaluate_objective(
        LossQuery(point, point.size, smoothing), penalty
    )
    for _ in range(MAX_STEPS):
        step = -(
            _invert_curvature(hessian, penalty.repeat(point.shape[1]))
            @ gradient.ravel()
        ).reshape(point.shape)
        slope = np.vdot(gradient, step)
        if -slope <= tolerance * (1 + value):
            return point + step
        query = LossQuery(point, point.size, smoothing)
        point, new_value, gradient, hessian = yield from _line_search(
            query, step, value, slope, penalty
        )
        if not new_value < value:
            return query.point
        value = new_value
    warnings.warn("Newton's method did not settle", ConvergenceWarning, stacklevel=2)
    return point


def _build_preconditioner(
    curvature: np.ndarray, penalty: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that applies the inverse of the outputs' shared curvature, given as a matrix or a diagonal."""
    if curvature.ndim == 2:
        return _invert_curvature(curvature, penalty).__matmul__
    inverse_diagonal = 1 / (curvature + penalty + 1e-11 * (1 + curvature))
    return inverse_diagonal[:, None].__mul__


def _conjugate_gradients(
    point: np.ndarray,
    value: float,
    gradient: np.ndarray,
    penalty: np.ndarray,
    precondition,
):
    """Solve for the Newton step using one Hessian-vector product per pass (Dembo and Steihaug, 1983).

    The residual tolerance is loose far from the minimum and tightens as the gradient shrinks.
    """
    step = np.zeros_like(gradient)
    residual = -gradient
    direction = precondition(residual)
    sq_norm = np.vdot(residual, direction)
    threshold = sq_norm * np.clip(np.sqrt(sq_norm / (1 + value)), 1e-4, 0.1)
    for _ in range(min(2 * gradient.size, MAX_STEPS) if sq_norm > 0 else 0):
        *_, hessian_product = yield LossQuery(point, 0, direction=direction)
        hessian_product = hessian_product + penalty[:, None] * direction
        if np.vdot(direction, hessian_product) <= 0:
            break
        alpha = sq_norm / np.vdot(direction, hessian_product)
        step = step + alpha * direction
        residual = residual - alpha * hessian_product
        preconditioned = precondition(residual)
        prev_sq_norm = sq_norm
        sq_norm = np.vdot(residual, preconditioned)
        if sq_norm <= threshold:
            break
        direction = preconditioned + sq_norm / prev_sq_norm * direction
    return step


def truncated_newton(
    point: np.ndarray, penalty: np.ndarray, tolerance: float
) -> Solver:
    """Minimise with Newton-CG when the full Hessian is too large, using the same stopping criterion as ``newton``.

    The curvature is used only as a preconditioner: one matrix shared by all outputs, or its diagonal if that matrix
    is also too large.
    """
    dim = len(point) if len(point) <= MAX_CURVATURE_SIDE else 1
    value, grad, curvature = yield from _evaluate_objective(
        LossQuery(point, dim), penalty
    )
    for _ in range(MAX_STEPS):
        step = yield from _conjugate_gradients(
            point, value, grad, penalty, _build_preconditioner(curvature, penalty)
        )
        slope = np.vdot(grad, step)
        if -slope <= tolerance * (1 + value):
            return point + step
        trial, new_value, grad, curvature = yield from _line_search(
            LossQuery(point, dim), step, value, slope, penalty
        )
        if not new_value < value:
            return point
        point, value = trial, new_value
    warnings.warn("Newton's method did not settle", ConvergenceWarning, stacklevel=2)
    return point


def _pack_curvature(query: LossQuery, sums: Sequence) -> Sequence:
    """Return the sums with the symmetric curvature matrix packed as its lower triangle."""
    if query.curvature_side <= 1:
        return sums
    return [*sums[:2], sums[2][np.tri(query.curvature_side, dtype=bool)]]


def _unpack_curvature(query: LossQuery, sums: Sequence) -> Sequence:
    """Restore the full curvature matrix in sums packed by ``_pack_curvature``."""
    if query.curvature_side <= 1:
        return sums
    lower_mask = np.tri(query.curvature_side, dtype=bool)
    curvature = np.empty(lower_mask.shape)
    curvature[lower_mask] = curvature.T[lower_mask] = sums[2]
    return [*sums[:2], curvature]


def run_solvers(
    blocks: Blocks,
    solvers: Sequence[Solver],
    loss_fn: Callable[[Block, int, LossQuery], Sequence],
    design_fn: Callable[[np.ndarray], np.ndarray],
) -> list[np.ndarray]:
    """Run all solvers to completion and return their solutions in input order.

    ``loss_fn(batch, index, query)`` returns the loss, gradient and curvature for a batch of rows whose features have
    been transformed by ``design_fn``. The design matrix is computed once per pass for all solvers and never cached,
    since it may be very wide.
    """
    pending = {index: next(solver) for index, solver in enumerate(solvers)}
    solutions = {}
    chunk_rows = max(CHUNK_CELLS // len(pending[0].point), MIN_CHUNK_ROWS)

    def evaluate_block(requests: list[tuple[int, LossQuery]], block: Block) -> list:
        spans = chunks(len(block.y), chunk_rows)
        batches = (
            Block(
                block.bits[span],
                design_fn(block.x[span]),
                block.y[span],
                block.fold[span],
            )
            for span in spans
        )
        totals = reduce(
            add,
            ([loss_fn(batch, *request) for request in requests] for batch in batches),
        )
        return [
            _pack_curvature(query, sums) for (_, query), sums in zip(requests, totals)
        ]

    while pending:
        requests = list(pending.items())
        n_bytes = sum(
            query.point.nbytes + 4 * query.curvature_side**2 for _, query in requests
        )
        for (index, query), packed_sums in zip(
            requests, blocks.total(partial(evaluate_block, requests), n_bytes)
        ):
            try:
                pending[index] = solvers[index].send(
                    _unpack_curvature(query, packed_sums)
                )
            except StopIteration as stop:
                solutions[index] = stop.value
                del pending[index]
    return [solutions[index] for index in range(len(solvers))]


def in_basis(solver: Solver, basis: np.ndarray) -> Solver:
    """Wrap a solver that works in the column basis ``basis`` so it yields and returns original-space coefficients."""
    query = next(solver)
    while True:
        value, gradient, hessian = yield query._replace(
            point=basis @ query.point, curvature_side=len(basis)
        )
        try:
            query = solver.send([value, basis.T @ gradient, basis.T @ hessian @ basis])
        except StopIteration as stop:
            return basis @ stop.value


def with_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x), x.dtype)])


def sum_single_output(
    design: np.ndarray, weights: np.ndarray, loss, slope, curvature, cutoff: float = 0.0
) -> list:
    """Aggregate the loss, gradient and Hessian of a single-output model.

    ``slope`` and ``curvature`` are the first and second derivatives of each row's loss with respect to its score.
    """
    weighted_curvature = weights * curvature
    active_rows = np.flatnonzero(weighted_curvature > cutoff)
    scaled = design[active_rows]
    scaled *= np.sqrt(weighted_curvature[active_rows])[:, None]
    return [weights @ loss, ((weights * slope) @ design)[:, None], scaled.T @ scaled]
