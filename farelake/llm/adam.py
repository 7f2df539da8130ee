"""Adam optimizer for the models trained in NumPy."""

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class AdamOptimizer:
    """Tracks the gradient moment estimates for one parameter array (Kingma and Ba, 2015)."""

    def __init__(self, epsilon: float = 1e-8):
        self._epsilon = epsilon
        self._steps = 0
        self._mean = 0.0
        self._square = 0.0

    def direction(self, gradient: np.ndarray) -> np.ndarray:
        """Update the moment estimates and return the step to subtract at a learning rate of 1."""
        self._steps += 1
        self._mean = _MEAN_DECAY * self._mean + (1 - _MEAN_DECAY) * gradient
        self._square = _SQUARE_DECAY * self._square + (1 - _SQUARE_DECAY) * gradient**2
        denominator = (
            np.sqrt(self._square / (1 - _SQUARE_DECAY**self._steps)) + self._epsilon
        )
        return self._mean / (1 - _MEAN_DECAY**self._steps) / denominator


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Compute a numerically stable softmax along `axis`."""
    weights = np.exp(logits - logits.max(axis, keepdims=True))
    weights /= weights.sum(axis, keepdims=True)
    return weights
