"""The Adam optimizer (Kingma and Ba 2015) and Glorot weight initialization (Glorot and Bengio 2010)."""

import math

import numpy as np

BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-8
# The moments of a weight with zero gradient decay into subnormal floats, which make arithmetic many times
# slower. Moments this small have no effect on the weights, so they are periodically flushed to zero.
_NEGLIGIBLE, _CLEAR_EVERY = 1e-30, 64


def glorot_uniform(
    rng: np.random.Generator, fan_in: int, fan_out: int, size: int
) -> np.ndarray:
    bound = math.sqrt(6 / (fan_in + fan_out))
    return rng.uniform(-bound, bound, size)


def initial_state(weights: np.ndarray) -> np.ndarray:
    """Return the initial optimizer state: the weights stacked with zeroed first and second moments."""
    return np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])


class Adam:
    """Adam optimizer that updates ``state`` in place. Another task can resume from just ``state`` and ``steps``."""

    def __init__(self, state: np.ndarray, steps: int = 0):
        self.state, self.steps = state, steps
        self.weights, self.mean, self.square = state

    def step(self, gradient: np.ndarray, learning_rate: float | np.ndarray) -> None:
        self.update(gradient, learning_rate * self.count_step())
        self.clear_negligible()

    def count_step(self) -> float:
        """Increment the step count and return the bias correction factor for the learning rate."""
        self.steps += 1
        return math.sqrt(1 - BETA_2**self.steps) / (1 - BETA_1**self.steps)

    def update(self, gradient: np.ndarray, step_size: float | np.ndarray) -> None:
        self.mean += (1 - BETA_1) * (gradient - self.mean)
        self.square += (1 - BETA_2) * (gradient * gradient - self.square)
        self.weights -= step_size * self.mean / (np.sqrt(self.square) + EPSILON)

    def clear_negligible(self) -> None:
        if self.steps % _CLEAR_EVERY == 0:
            for moment in (self.mean, self.square):
                moment[np.abs(moment) < _NEGLIGIBLE] = 0
