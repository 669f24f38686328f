"""A bidirectional gated recurrent unit (GRU) network for byte-level sequence labelling.

The cell follows Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014).
Both directions are computed in the same vectorized operations. Input windows are ``[time, window]``
byte arrays, and hidden states are ``[time, direction, window, unit]`` in processing order.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from fundlens.runtime import register_module_by_value

register_module_by_value(__name__)

_BYTE_VALUES = 256
_RESET, _UPDATE, _PROPOSAL = range(3)
_MAX_GRADIENT_NORM = 1.0


class Network(NamedTuple):
    """GRU parameters. The gate axis is ordered reset, update, candidate state (``_PROPOSAL``)."""

    inputs: (
        np.ndarray
    )  # [gate, direction * 256 + byte, unit], including the gate biases
    recurrent: np.ndarray  # [gate, direction, unit, unit]
    output: np.ndarray  # [direction, label, unit]
    bias: np.ndarray  # [label]

    @classmethod
    def random(cls, n_labels: int, n_units: int, rng: np.random.Generator) -> "Network":
        """Initialize small random weights, with update gates biased towards retaining state."""
        inputs = rng.normal(0, 0.3, (3, 2 * _BYTE_VALUES, n_units))
        inputs[_UPDATE] += 1
        recurrent = rng.normal(0, n_units**-0.5, (3, 2, n_units, n_units))
        output = rng.normal(0, n_units**-0.5, (2, n_labels, n_units))
        return cls(
            *(
                w.astype(np.float32)
                for w in (inputs, recurrent, output, np.zeros(n_labels))
            )
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return per-position label probabilities with shape ``[label, time, window]``."""
        return self._classify(self._states(_build_bidirectional_indices(windows)))

    def gradient(
        self, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> tuple[float, "Network"]:
        """Return the weighted cross-entropy loss over all positions, and its gradient.

        Uses full backpropagation through time in both directions.
        """
        indices = _build_bidirectional_indices(windows)
        cache = []
        states = self._states(indices, cache)
        probabilities = self._classify(states)
        one_hot = np.arange(len(self.bias))[:, None, None] == labels
        loss = -np.sum(weights * np.log((probabilities * one_hot).sum(axis=0) + 1e-12))

        d_logits = (
            ((probabilities - one_hot) * weights)
            .astype(states.dtype)
            .transpose(1, 2, 0)
        )
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_hidden = d_logits @ self.output
        d_embeddings = np.empty((len(indices), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_next = np.zeros_like(states[0])
        for step in reversed(range(len(indices))):
            (reset, update, candidate), h_proj = cache[step]
            h_prev = states[step]
            d_state = d_next + d_hidden[step]
            d_gates = d_embeddings[step]
            d_gates[_PROPOSAL] = d_state * (1 - update) * (1 - candidate**2)
            d_gates[_UPDATE] = d_state * (h_prev - candidate) * update * (1 - update)
            d_gates[_RESET] = d_gates[_PROPOSAL] * h_proj * reset * (1 - reset)
            d_h_proj = d_gates.copy()
            d_h_proj[_PROPOSAL] *= reset
            d_recurrent += h_prev.swapaxes(-1, -2) @ d_h_proj
            d_next = d_state * update + (
                d_h_proj @ self.recurrent.swapaxes(-1, -2)
            ).sum(axis=0)

        d_output = (d_logits.swapaxes(-1, -2) @ states[1:]).sum(axis=0)
        d_bias = d_logits[:, 0].sum(axis=(0, 1))
        return loss, Network(
            self._sum_by_byte(indices, d_embeddings), d_recurrent, d_output, d_bias
        )

    def _states(self, indices: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the forward pass, returning the initial zero state and the state after each step.

        If ``cache`` is given, each step's gate activations are appended to it for backpropagation.
        """
        shape = (len(indices) + 1, *indices.shape[1:], self.inputs.shape[-1])
        states = np.empty(shape, self.inputs.dtype)
        states[0] = 0
        for step, step_indices in enumerate(indices):
            h_prev, h_next = states[step], states[step + 1]
            gates = self.inputs.take(step_indices, axis=1)
            h_proj = h_prev @ self.recurrent
            gates[:_PROPOSAL] += h_proj[:_PROPOSAL]
            _apply_sigmoid(gates[:_PROPOSAL])
            reset, update, candidate = gates
            candidate += reset * h_proj[_PROPOSAL]
            np.tanh(candidate, out=candidate)
            np.subtract(h_prev, candidate, out=h_next)
            h_next *= update
            h_next += candidate
            if cache is not None:
                cache.append((gates, h_proj[_PROPOSAL]))
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.output @ states[1:].swapaxes(-1, -2)
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias[:, None]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return (exp_logits / exp_logits.sum(axis=1, keepdims=True)).swapaxes(0, 1)

    def _sum_by_byte(self, indices: np.ndarray, grads: np.ndarray) -> np.ndarray:
        _, n_rows, n_units = self.inputs.shape
        flat_idx = (indices[..., None] * n_units + np.arange(n_units)).ravel()
        sums = [
            np.bincount(flat_idx, grads[:, gate].ravel(), n_rows * n_units)
            for gate in range(3)
        ]
        return np.reshape(sums, self.inputs.shape).astype(self.inputs.dtype)


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Run one Adam step per learning rate, on batches of windows, labels and position weights."""
    first_moments = [np.zeros_like(param) for param in network]
    second_moments = [np.zeros_like(param) for param in network]
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
        _, grads = network.gradient(*batch)
        norm = np.sqrt(sum(np.square(g).sum() for g in grads))
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            grad = grad / max(1.0, norm / _MAX_GRADIENT_NORM)
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def _build_bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return indices into the input embedding table with shape ``[time, direction, window]``."""
    indices = windows.astype(np.intp)
    return np.ascontiguousarray(
        np.stack([indices, indices[::-1] + _BYTE_VALUES], axis=1)
    )


def _apply_sigmoid(values: np.ndarray) -> None:
    """Apply the sigmoid in place using tanh, which is faster than exp and cannot overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
