"""A second-order factorization machine for sparse rows, with logistic loss.

Implements Rendle, "Factorization Machines" (2010). Each feature has a linear weight and a latent
vector, and each pairwise interaction is the inner product of two latent vectors. A row's
interactions are summed in time linear in its number of features.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fundlens.runtime import register_module_by_value

register_module_by_value(__name__)

_BATCH_SIZE = 32
_LEARNING_RATE = 0.2
_WEIGHT_DECAY = 1e-3
_INIT_SCALE = 0.05
# A nonzero initial AdaGrad accumulator keeps updates small for features with small gradients.
_INITIAL_ACCUMULATOR = 0.05


class SparseRows(NamedTuple):
    """CSR matrix: row ``i`` has ``features`` and ``values`` in ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Return the per-row sums of an array aligned with ``features``."""
        is_nonempty = np.diff(self.bounds) > 0
        sums = np.zeros((len(is_nonempty), *entries.shape[1:]), entries.dtype)
        sums[is_nonempty] = np.add.reduceat(entries, self.bounds[:-1][is_nonempty])
        return sums


@dataclass
class FactorizationMachine:
    """Column 0 of ``parameters`` holds the linear weights; the rest hold the latent vectors."""

    bias: float
    parameters: np.ndarray

    @classmethod
    def random(cls, num_features: int, num_factors: int, rng: np.random.Generator):
        """Initialize with zero weights and small random latent vectors to break symmetry."""
        parameters = rng.normal(0, _INIT_SCALE, (num_features, 1 + num_factors)).astype(
            np.float32
        )
        parameters[:, 0] = 0
        return cls(0.0, parameters)

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return self._forward(rows)[0]

    def train(
        self, get_rows, labels: np.ndarray, steps: int, rng: np.random.Generator
    ) -> None:
        """Train with AdaGrad on random mini-batches; ``get_rows`` maps example indices to rows."""
        accumulator = np.full_like(self.parameters, _INITIAL_ACCUMULATOR)
        bias_accumulator = _INITIAL_ACCUMULATOR
        for _ in range(steps):
            batch = rng.integers(len(labels), size=_BATCH_SIZE)
            bias_grad, feature_ids, grads = self.gradient(
                get_rows(batch), labels[batch]
            )
            grads += _WEIGHT_DECAY * self.parameters[feature_ids]
            accumulator[feature_ids] += grads**2
            self.parameters[feature_ids] -= (
                _LEARNING_RATE * grads / np.sqrt(accumulator[feature_ids])
            )
            bias_accumulator += bias_grad**2
            self.bias -= bias_grad / bias_accumulator**0.5

    def gradient(self, rows: SparseRows, labels: np.ndarray):
        """Return the bias gradient, active feature ids and their gradients for the summed loss."""
        probabilities, terms, sums = self._forward(rows)
        errors = (probabilities - labels).astype(terms.dtype)
        counts = np.diff(rows.bounds)
        entry_grads = np.repeat(sums, counts, axis=0) - terms
        entry_grads[:, 0] = 1
        entry_grads *= (np.repeat(errors, counts) * rows.values)[:, None]
        feature_ids, inverse_indices = np.unique(rows.features, return_inverse=True)
        grads = [
            np.bincount(inverse_indices, column, len(feature_ids))
            for column in entry_grads.T
        ]
        return (
            float(errors.sum()),
            feature_ids,
            np.stack(grads, axis=1).astype(terms.dtype),
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=0) * rows.values[:, None]
        sums = rows.sums(terms)
        sum_of_squares = rows.sums(np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]))
        interactions = (np.square(sums[:, 1:]).sum(axis=1) - sum_of_squares) / 2
        logits = self.bias + (sums[:, 0] + interactions).astype(np.float64)
        return (1 + np.tanh(logits / 2)) / 2, terms, sums
