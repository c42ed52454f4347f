"""A bidirectional GRU (Cho et al., 2014) that classifies each byte in a batch of windows.

Each window is a column of a byte array, padded with ``PAD``. Both directions are computed in one array operation:
hidden states have shape (direction, window, unit), and gates add a leading axis for update, reset and candidate.
"""

from __future__ import annotations

import numpy as np

from landfall.llm.fitting import Weights, softmax

PAD = 256

_N_INPUTS = 257


class BiGru:
    def __init__(self, n_labels: int, n_units: int, random: np.random.Generator):
        def normal(scale: float, *shape: int) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        inputs = normal(0.1, 3, 2 * _N_INPUTS, n_units)
        # Bias the update gates toward the previous state. Padding saturates them, so it leaves the state unchanged.
        inputs[0] += 1.5
        inputs[0, PAD::_N_INPUTS] = 60
        self.weights: Weights = {
            "inputs": inputs,
            "recurrent": normal(0.5 / n_units**0.5, 3, 2, n_units, n_units),
            "output": normal(1 / n_units**0.5, 2, n_labels, n_units),
            "bias": np.zeros((n_labels, 1), np.float32),
        }

    def label_positions(
        self, windows: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return probabilities of shape (position, label, window), with zeros at padded positions.

        If given, ``tape`` records the activations of each step for backpropagation.
        """
        inputs, recurrent, output, bias = self.weights.values()
        length, n_windows = windows.shape
        state = np.zeros((2, n_windows, recurrent.shape[-1]), recurrent.dtype)
        logits = np.tile(bias, (length, 1, n_windows))
        for step, input_indices in enumerate(_bidirectional_indices(windows)):
            gates = inputs.take(input_indices, axis=1)
            hidden_proj = state @ recurrent
            update, reset, candidate = gates
            gates[:2] += hidden_proj[:2]
            _apply_sigmoid(gates[:2])
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            if tape is not None:
                tape.append((state, gates, hidden_proj[2]))
            state = candidate + update * (state - candidate)
            forward, backward = output @ state.mT
            logits[step] += forward
            logits[-1 - step] += backward
        return softmax(logits, axis=1) * (windows != PAD)[:, None]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute the loss gradients by backpropagation through time.

        The loss is the mean cross-entropy of all unpadded positions against their window's label.
        """
        inputs, recurrent, output, bias = self.weights.values()
        tape, is_text = [], (windows != PAD)[:, None]
        d_logits = self.label_positions(windows, tape)
        d_logits -= is_text & (labels == np.arange(len(bias))[:, None])
        d_logits /= is_text.sum()

        d_recurrent = np.zeros_like(recurrent)
        d_output = np.zeros_like(output)
        d_gates = np.empty((len(tape), *tape[0][1].shape), recurrent.dtype)
        d_state = 0
        for step, (prev_state, (update, reset, candidate), hidden_proj) in reversed(
            list(enumerate(tape))
        ):
            d_step_logits = np.stack([d_logits[step], d_logits[-1 - step]])
            d_output += d_step_logits @ (candidate + update * (prev_state - candidate))
            d_state = d_state + d_step_logits.mT @ output
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_gates[step] = d_update, d_reset, d_candidate
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
            d_recurrent += prev_state.mT @ d_hidden_proj
            d_state = d_state * update + (d_hidden_proj @ recurrent.mT).sum(axis=0)

        indices = (
            np.arange(inputs.size)
            .reshape(inputs.shape)
            .take(_bidirectional_indices(windows), axis=1)
        )
        d_inputs = np.bincount(
            indices.ravel(), d_gates.swapaxes(0, 1).ravel(), inputs.size
        ).reshape(inputs.shape)
        d_bias = d_logits.sum(axis=(0, 2))[:, None]
        return {
            "inputs": d_inputs,
            "recurrent": d_recurrent,
            "output": d_output,
            "bias": d_bias,
        }


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape (step, direction, window)."""
    return np.stack([windows, windows[::-1] + _N_INPUTS], axis=1)


def _apply_sigmoid(values: np.ndarray) -> None:
    with np.errstate(over="ignore"):
        np.exp(np.negative(values, out=values), out=values)
    values += 1
    np.reciprocal(values, out=values)
