"""Activation functions and an optimiser shared by the small models in this package."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Convert ``logits`` to probabilities along ``axis``, in place."""
    logits -= logits.max(axis=axis, keepdims=True)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=axis, keepdims=True)
    return logits


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], learning_rate: float) -> None:
        self.parameters = parameters
        self.rate = learning_rate
        self.steps = 0
        self.means = [np.zeros_like(param) for param in parameters]
        self.squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimisation step, overwriting ``gradients``. Moments are stored as exponentially decaying sums."""
        self.steps += 1
        step_size = (
            self.rate
            * ((1 - 0.999**self.steps) / 0.001) ** 0.5
            * 0.1
            / (1 - 0.9**self.steps)
        )
        for param, first_moment, second_moment, gradient in zip(
            self.parameters, self.means, self.squares, gradients, strict=True
        ):
            # Add an epsilon so the moments of unused weights do not decay into subnormal floats, which are slow.
            gradient += 1e-15
            first_moment *= 0.9
            first_moment += gradient
            second_moment *= 0.999
            second_moment += np.square(gradient, out=gradient)
            update = np.sqrt(second_moment, out=gradient)
            update += 3e-6
            np.divide(first_moment, update, out=update)
            update *= step_size
            param -= update
