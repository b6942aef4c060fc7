"""Mini-batch gradient descent for the small classifiers that are fitted on a bounded sample."""

from collections.abc import Callable, Sequence

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rates: Sequence[float],
) -> None:
    """Optimize ``parameters`` in place with Adam, decaying learning rates to zero over the second half of the steps."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        lr_scale = (
            min(1, 2 - 2 * step / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, lr, m, v, gradient in zip(
            parameters, rates, first_moments, second_moments, gradient_fn(), strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            parameter -= lr * lr_scale * m / (np.sqrt(v) + 1e-8)


class SparseParameters:
    """Parameter matrix with sparse row updates, trained with FTRL-Proximal (McMahan et al., 2013).

    Each row's L2 norm is penalised (group lasso), so the row is exactly zero until its accumulated gradient exceeds
    the penalty. Weights are computed lazily from accumulators, so untouched rows cost nothing per step.
    """

    def __init__(
        self, initial: np.ndarray, learning_rate: float, penalty: float | np.ndarray
    ):
        self._rate = learning_rate
        self._penalty = np.broadcast_to(penalty, len(initial))
        self._pull = initial / learning_rate
        self._inertia = np.ones(len(initial))

    def at(self, rows: Sequence[int], epochs: float) -> np.ndarray:
        """Return the weights of ``rows`` after ``epochs`` passes over the data, applying the penalty once per epoch."""
        linear_term = self._pull.take(rows, axis=0)
        shrink_factor = np.maximum(
            1
            - epochs
            * self._penalty[rows]
            / (np.sqrt(np.vecdot(linear_term, linear_term)) + 1e-12),
            0,
        )
        return linear_term * (shrink_factor * self._rate / self._inertia[rows])[:, None]

    def learn(
        self, rows: Sequence[int], weights: np.ndarray, gradients: np.ndarray
    ) -> None:
        """Update the accumulators with ``gradients`` evaluated at ``weights``. ``rows`` must be distinct."""
        old_norm = self._inertia[rows]
        self._inertia[rows] = new_norm = np.sqrt(
            old_norm**2 + np.vecdot(gradients, gradients)
        )
        self._pull[rows] = (
            self._pull.take(rows, axis=0)
            + weights * ((new_norm - old_norm) / self._rate)[:, None]
            - gradients
        )
