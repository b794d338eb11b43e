"""A bidirectional LSTM for binary sequence labelling.

Variable-length sequences are batched without padding: their items are ordered by time step,
longest sequence first, so each step operates on one contiguous slice. Axis 0 is the direction.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from railboard.llm.learning import Weights, init_layer_weights, sigmoid


class _Step(NamedTuple):
    items: np.ndarray
    earlier_hidden: np.ndarray
    earlier_cell: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


def init_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialise weights. The last axis holds the input, forget and output gates and candidate."""
    bias = np.zeros((2, 1, 4 * units), np.float32)
    bias[..., units : 2 * units] = 2
    return {
        "input": init_layer_weights(rng, 2, input_size, 4 * units),
        "recurrent": init_layer_weights(rng, 2, units, 4 * units),
        "bias": bias,
        "output": init_layer_weights(rng, 2, units, 1),
        "output_bias": np.zeros(1, np.float32),
    }


def predict(weights: Weights, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a probability for each row of ``inputs``, which holds the concatenated sequences."""
    return _predict_probabilities(
        weights, _steps(weights, inputs, lengths), len(inputs)
    )


def compute_gradients(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
    steps = list(_steps(weights, inputs, lengths))
    d_logits = (
        _predict_probabilities(weights, iter(steps), len(inputs)) - labels
    ) / len(inputs)
    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    gradients["output_bias"] += d_logits.sum()
    units = weights["recurrent"].shape[1]
    d_hidden_next, d_cell_next = np.zeros((2, 2, len(lengths), units), inputs.dtype)
    for step in reversed(steps):
        num_active = step.items.shape[1]
        d_step_logits = d_logits[step.items][..., None]
        input_gate, forget_gate, output_gate = (
            step.gates[..., n * units : (n + 1) * units] for n in range(3)
        )
        d_hidden = d_hidden_next[:, :num_active] + d_step_logits * weights["output"].mT
        d_cell = d_cell_next[:, :num_active] + d_hidden * output_gate * (
            1 - step.squashed_cell**2
        )
        d_gates = [
            d_cell * step.candidate,
            d_cell * step.earlier_cell,
            d_hidden * step.squashed_cell,
        ]
        d_gate_logits = np.dstack(d_gates) * (step.gates * (1 - step.gates))
        d_preactivations = np.dstack(
            [d_gate_logits, d_cell * input_gate * (1 - step.candidate**2)]
        )
        gradients["output"] += step.hidden.mT @ d_step_logits
        gradients["input"] += inputs[step.items].mT @ d_preactivations
        gradients["recurrent"] += step.earlier_hidden.mT @ d_preactivations
        gradients["bias"] += d_preactivations.sum(axis=1, keepdims=True)
        d_hidden_next[:, :num_active] = d_preactivations @ weights["recurrent"].mT
        d_cell_next[:, :num_active] = d_cell * forget_gate
    return gradients


def _steps(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray
) -> Iterator[_Step]:
    units = weights["recurrent"].shape[1]
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)[order]
    lengths = lengths[order]
    hidden, cell = np.zeros((2, 2, len(lengths), units), inputs.dtype)
    for time_step in itertools.count():
        num_active = np.count_nonzero(lengths > time_step)
        if not num_active:
            return
        ends = ends[:num_active]
        lengths = lengths[:num_active]
        row_indices = np.stack([ends - lengths + time_step, ends - 1 - time_step])
        prev_hidden = hidden[:, :num_active]
        prev_cell = cell[:, :num_active]
        preactivations = (
            inputs[row_indices] @ weights["input"] + prev_hidden @ weights["recurrent"]
        )
        preactivations += weights["bias"]
        gates = sigmoid(preactivations[..., : 3 * units])
        candidate = np.tanh(preactivations[..., 3 * units :])
        cell = (
            gates[..., :units] * candidate + gates[..., units : 2 * units] * prev_cell
        )
        tanh_cell = np.tanh(cell)
        hidden = gates[..., 2 * units :] * tanh_cell
        yield _Step(
            row_indices, prev_hidden, prev_cell, gates, candidate, tanh_cell, hidden
        )


def _predict_probabilities(
    weights: Weights, steps: Iterator[_Step], count: int
) -> np.ndarray:
    logits = np.repeat(weights["output_bias"], count)
    for step in steps:
        np.add.at(logits, step.items, (step.hidden @ weights["output"])[..., 0])
    return sigmoid(logits)
