"""Activations, weight initialisation and the Adam optimiser for this package's small models."""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def init_layer_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Sample LeCun normal weights, which preserve input variance. Axis -2 is the fan-in."""
    return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)


class Adam:
    """In-place Adam optimiser whose learning rate decays linearly to zero over ``total_steps``."""

    def __init__(self, weights: Weights, rate: float, total_steps: int) -> None:
        self._weights = weights
        self._rate = rate
        self._steps = total_steps
        self._step = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def update(self, gradients: Weights) -> None:
        step_size = self._rate * (1 - self._step / self._steps)
        self._step += 1
        step_size *= (1 - 0.99**self._step) ** 0.5 / (1 - 0.9**self._step)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
