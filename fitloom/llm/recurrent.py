"""A gated recurrent network (Cho and others, 2014) that predicts the next unit, for use inside tasks.

The output is factored by class (Goodman, 2001): one softmax picks the class, and another the unit within it, so a
prediction costs the square root of the number of units. Unit u is member ``u % class_size`` of class
``u // class_size``. States have one column per lane, a lane being one of the texts that are read side by side.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

END = 0
PREDICTIONS_AT_ONCE = 8192
MAX_GRADIENT_NORM = 1.0
# Single-precision exponentials of scores up to this size neither overflow nor vanish.
MAX_SAFE_LOGIT = 80


class StepCache(NamedTuple):
    """What one step of reading leaves for the backward pass."""

    goes_on: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class Prediction(NamedTuple):
    """Predictions sorted by the class of their target. Odds have a column per prediction, and are not normalised."""

    order: np.ndarray
    features: np.ndarray
    classes: np.ndarray
    members: np.ndarray
    class_rows: list[slice]
    class_odds: np.ndarray
    member_odds: np.ndarray


def _exp_scores_in_place(scores: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """States lie between -1 and 1, so the weights bound the scores, and show whether those must be shifted first."""
    if np.abs(weights).sum(axis=-1).max() > MAX_SAFE_LOGIT:
        scores -= scores.max(axis=0)
    return np.exp(scores, out=scores)


def _sigmoid_in_place(scores: np.ndarray) -> np.ndarray:
    scores *= 0.5
    np.tanh(scores, out=scores)
    scores += 1
    scores *= 0.5
    return scores


def _target_probabilities(odds: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    return odds.take(chosen * len(chosen) + np.arange(len(chosen))) / odds.sum(axis=0)


def _loss_gradient_in_place(odds: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The gradient of the log loss by the scores."""
    odds *= 1 / odds.sum(axis=0)
    odds.ravel()[chosen * len(chosen) + np.arange(len(chosen))] -= 1
    return odds


class Network(NamedTuple):
    """The weights. Gate rows are those of update, reset and candidate; the last column of an output is its bias."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    to_member: np.ndarray

    @classmethod
    def initial(
        cls, unit_counts: np.ndarray, n_classes: int, width: int, seed: int
    ) -> "Network":
        """Small random weights, with output biases that predict each unit by its frequency."""
        random = np.random.default_rng(seed)
        counts = unit_counts.reshape(n_classes, -1)

        def weights(scale: float, *shape: int) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        to_class = weights(0.05, n_classes, width + 1)
        to_member = weights(0.05, *counts.shape, width + 1)
        to_class[:, -1], to_member[..., -1] = np.log(
            counts.sum(axis=1) / counts.sum()
        ), np.log(counts / counts.sum())
        gates = (weights(width**-0.5, 3 * width, width) for _ in range(2))
        # Update gates start at different time scales, some of which remember far back.
        gate_bias = np.append(np.linspace(-1, 3, width), np.zeros(2 * width)).astype(
            np.float32
        )[:, None]
        return cls(
            weights(0.1, len(unit_counts), width),
            *gates,
            gate_bias,
            to_class,
            to_member
        )

    @property
    def width(self) -> int:
        return self.from_state.shape[1]

    def flat(self) -> np.ndarray:
        return np.concatenate([weights.ravel() for weights in self])

    def shaped(self, flat: np.ndarray) -> "Network":
        """A network like this one whose weights are views of ``flat``."""
        parts = np.split(flat, np.cumsum([weights.size for weights in self])[:-1])
        return Network(
            *(part.reshape(weights.shape) for part, weights in zip(parts, self))
        )

    def read(
        self,
        inputs: np.ndarray,
        state: np.ndarray,
        steps: list[StepCache] | None = None,
    ) -> np.ndarray:
        """The state after each row of ``inputs``. ``END`` starts a new text, and clears the state of its lane."""
        width = self.width
        embedded = np.column_stack(
            [self.embedding, np.ones(len(self.embedding), state.dtype)]
        )
        from_input = np.hstack([self.from_input, self.gate_bias])
        states = np.empty((len(inputs), *state.shape), state.dtype)
        for units, goes_on, after in zip(
            inputs, (inputs != END).astype(state.dtype), states
        ):
            drive = from_input @ embedded.take(units, axis=0).T
            before = state * goes_on
            recurrent = self.from_state @ before
            recurrent[: 2 * width] += drive[: 2 * width]
            gates = _sigmoid_in_place(recurrent[: 2 * width])
            recalled = recurrent[2 * width :]
            candidate = gates[width:] * recalled
            candidate += drive[2 * width :]
            np.tanh(candidate, out=candidate)
            state = np.subtract(before, candidate, out=after)
            state *= gates[:width]
            state += candidate
            if steps is not None:
                steps.append(StepCache(goes_on, before, gates, recalled, candidate))
        return states

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, counted: np.ndarray
    ) -> Prediction:
        n_classes, class_size, _ = self.to_member.shape
        places = np.flatnonzero(counted)
        order = places[np.argsort(targets.ravel()[places] // class_size, kind="stable")]
        classes, members = (
            part.astype(np.intp) for part in np.divmod(targets.take(order), class_size)
        )
        features = np.ones((*targets.shape, self.width + 1), states.dtype)
        features[..., :-1] = states.transpose(0, 2, 1)
        features = features.reshape(targets.size, -1).take(order, axis=0)
        class_rows = [
            slice(*ends)
            for ends in pairwise(
                np.searchsorted(classes, np.arange(n_classes + 1)).tolist()
            )
        ]
        member_scores = np.empty((class_size, len(order)), states.dtype)
        for weights, rows in zip(self.to_member, class_rows):
            np.matmul(weights, features[rows].T, out=member_scores[:, rows])
        odds = _exp_scores_in_place(
            self.to_class @ features.T, self.to_class
        ), _exp_scores_in_place(member_scores, self.to_member)
        return Prediction(order, features, classes, members, class_rows, *odds)

    def log_probabilities(
        self, states: np.ndarray, targets: np.ndarray, counted: np.ndarray
    ) -> np.ndarray:
        """The natural log probability of the ``counted`` targets of each lane."""
        found = self._predict(states, targets, counted)
        shares = _target_probabilities(found.class_odds, found.classes).astype(float)
        shares *= _target_probabilities(found.member_odds, found.members)
        return np.bincount(
            found.order % targets.shape[1], np.log(shares), targets.shape[1]
        )

    def gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        counted: np.ndarray,
        state: np.ndarray,
    ) -> tuple["Network", np.ndarray]:
        """The gradient of one window's summed loss, not followed back beyond the window; and the state after it."""
        width, steps = self.width, []
        states = self.read(inputs, state, steps)
        found = self._predict(states, targets, counted)
        class_errors = _loss_gradient_in_place(found.class_odds, found.classes)
        member_errors = _loss_gradient_in_place(found.member_odds, found.members)
        to_member = np.stack(
            [member_errors[:, rows] @ found.features[rows] for rows in found.class_rows]
        )
        by_order = class_errors.T @ self.to_class[:, :-1]
        for weights, rows in zip(self.to_member, found.class_rows):
            by_order[rows] += member_errors[:, rows].T @ weights[:, :-1]
        state_errors = np.zeros((*targets.shape, width), states.dtype)
        state_errors.reshape(-1, width)[found.order] = by_order
        through_time = self._back_through_time(inputs, steps, state_errors)
        return (
            Network(*through_time, class_errors @ found.features, to_member),
            states[-1],
        )

    def _back_through_time(
        self, inputs: np.ndarray, steps: list[StepCache], state_errors: np.ndarray
    ) -> tuple:
        """The gradients of the embedding and the gates, given those of each step's state by its own prediction."""
        width, carried = self.width, 0
        from_input, from_state, gate_bias = map(
            np.zeros_like, (self.from_input, self.from_state, self.gate_bias)
        )
        input_errors = np.empty((width, *inputs.shape))
        for time, step in reversed(list(enumerate(steps))):
            error = np.ascontiguousarray(state_errors[time].T) + carried
            retained = error * step.gates[:width]
            drive = np.empty((3 * width, inputs.shape[1]), error.dtype)
            np.multiply(error - retained, 1 - step.candidate**2, out=drive[2 * width :])
            np.multiply(error, step.before - step.candidate, out=drive[:width])
            np.multiply(drive[2 * width :], step.recalled, out=drive[width : 2 * width])
            drive[: 2 * width] *= step.gates
            drive[: 2 * width] *= 1 - step.gates
            from_input += drive @ self.embedding.take(inputs[time], axis=0)
            gate_bias += drive @ np.ones((inputs.shape[1], 1), error.dtype)
            input_errors[:, time] = self.from_input.T @ drive
            drive[2 * width :] *= step.gates[width:]
            from_state += drive @ step.before.T
            carried = (retained + self.from_state.T @ drive) * step.goes_on
        units = inputs.ravel().astype(np.intp)
        embedding = np.stack(
            [
                np.bincount(units, row.ravel(), len(self.embedding))
                for row in input_errors
            ],
            axis=1,
        )
        return embedding.astype(self.embedding.dtype), from_input, from_state, gate_bias


def _build_window(
    units: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_steps: int
) -> tuple[np.ndarray, ...]:
    """Inputs, targets and which of them count, for lanes that go on at ``starts``. ``units`` must end with ``END``."""
    places = starts + np.arange(n_steps)[:, None]
    return (
        units.take(places - 1, mode="wrap"),
        units.take(places, mode="wrap"),
        places < ends,
    )


def train(
    network: Network,
    units: np.ndarray,
    window: int,
    n_updates: int,
    learning_rate: float,
) -> Network:
    """One pass of Adam over consecutive texts, by backpropagation through ``window`` steps at a time.

    The units are cut into as many lanes as make ``n_updates`` windows, and each lane's state goes on to its next.
    """
    lane_length = window * min(n_updates, -(-len(units) // window))
    starts = np.arange(0, len(units), lane_length)
    weights = network.flat()
    network, state = network.shaped(weights), np.zeros(
        (network.width, len(starts)), weights.dtype
    )
    mean = np.zeros_like(weights)
    square = np.zeros_like(weights)
    for update, done in enumerate(range(0, lane_length, window), start=1):
        inputs, targets, counted = _build_window(
            units, starts + done, len(units), window
        )
        gradient, state = network.gradient(inputs, targets, counted, state)
        slope = gradient.flat() / int(counted.sum())
        slope /= max(1.0, float(np.linalg.norm(slope)) / MAX_GRADIENT_NORM)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        rate = (
            learning_rate
            * (1 - done / lane_length)
            * (1 - 0.99**update) ** 0.5
            / (1 - 0.9**update)
        )
        weights -= rate * mean / (np.sqrt(square) + 1e-6)
    return network


def log_likelihoods(
    network: Network, units: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """The natural log probability of each whole text. Its state is carried from window to window until it ends."""
    sums = np.zeros(len(bounds) - 1)
    texts = np.arange(len(sums))
    starts = bounds[:-1]
    ends = bounds[1:]
    state = np.zeros((network.width, len(texts)), network.embedding.dtype)
    while len(texts):
        n_steps = min(
            max(PREDICTIONS_AT_ONCE // len(texts), 1), int((ends - starts).max())
        )
        inputs, targets, counted = _build_window(units, starts, ends, n_steps)
        states = network.read(inputs, state)
        sums[texts] += network.log_probabilities(states, targets, counted)
        unfinished = starts + n_steps < ends
        texts = texts[unfinished]
        starts = starts[unfinished] + n_steps
        ends = ends[unfinished]
        state = states[-1].compress(unfinished, axis=1)
    return sums
