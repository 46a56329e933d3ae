"""A linear-chain conditional random field with the labels bad (0) and good (1).

A label sequence ``y`` has the log weight ``sum(emission[t] * y[t])`` plus
``sum(transition[y[t - 1], y[t]])``. Chains are concatenated in one array and processed as a batch.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from fleetkeeper.llm.arrays import counts_to_indices, counts_to_offsets


class LinearChains:
    """A batch of concatenated chains with the given lengths."""

    def __init__(self, lengths: np.ndarray):
        _, positions = counts_to_indices(lengths)
        by_position = np.argsort(positions, kind="stable")
        self._steps = np.split(
            by_position, counts_to_offsets(np.bincount(positions))[1:-1]
        )[1:]
        self._followers = np.flatnonzero(positions > 0)
        self._ends = counts_to_offsets(lengths)[1:][lengths > 0] - 1

    def marginals(self, emission: np.ndarray, transition: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of the good label, given its whole chain."""
        forward, backward = self._forward_backward(emission, transition)
        return _sigmoid(forward + backward)

    def loss(
        self, emission: np.ndarray, transition: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood and its emission and transition gradients."""
        forward, backward = self._forward_backward(emission, transition)
        curr_idx = self._followers
        prev_idx = self._followers - 1
        log_partition = np.logaddexp(
            transition[0, 0], forward[prev_idx] + transition[1, 0]
        ).sum()
        log_partition += np.logaddexp(0, forward[self._ends]).sum()
        observed = np.bincount(
            2 * labels[prev_idx] + labels[curr_idx], minlength=4
        ).reshape(2, 2)
        pair_scores = np.tile(transition, (len(curr_idx), 1, 1))
        pair_scores[:, 1, :] += forward[prev_idx, None]
        pair_scores[:, :, 1] += (emission + backward)[curr_idx, None]
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=(1, 2), keepdims=True))
        expected = (pair_scores / pair_scores.sum(axis=(1, 2), keepdims=True)).sum(
            axis=0
        )
        nll = log_partition - (emission * labels).sum() - (transition * observed).sum()
        return nll, _sigmoid(forward + backward) - labels, expected - observed

    def _forward_backward(self, emission: np.ndarray, transition: np.ndarray):
        """Return both messages as log odds of good. Only forward includes the item's emission."""

        def propagate(msg: np.ndarray, trans: np.ndarray) -> np.ndarray:
            return np.logaddexp(trans[0, 1], msg + trans[1, 1]) - np.logaddexp(
                trans[0, 0], msg + trans[1, 0]
            )

        forward = emission.copy()
        backward = np.zeros_like(emission)
        for indices in self._steps:
            forward[indices] += propagate(forward[indices - 1], transition)
        for indices in reversed(self._steps):
            backward[indices - 1] = propagate(
                emission[indices] + backward[indices], transition.T
            )
        return forward, backward


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int = 150,
) -> np.ndarray:
    """Minimise a strictly convex ``objective`` with L-BFGS. It must return (value, gradient)."""
    x, (value, gradient), history = x0, objective(x0), []
    for _ in range(steps):
        direction, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction = direction - alphas[-1] * y
        if history:
            s, y = history[-1]
            direction = direction * (s @ y) / (y @ y)
        for (s, y), alpha in zip(history, reversed(alphas), strict=True):
            direction = direction + (alpha - y @ direction / (s @ y)) * s
        while (trial := objective(x + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 4
        if value - trial[0] <= 1e-6 * value:
            break
        history = [*history[-9:], (direction, trial[1] - gradient)]
        x, (value, gradient) = x + direction, trial
    return x


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
