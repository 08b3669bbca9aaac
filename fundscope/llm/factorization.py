"""A second-order factorization machine (Rendle, ICDM 2010) for binary classification.

Each feature has a linear weight and a latent vector, and each pair of features contributes the dot
product of their vectors. Pairwise interactions thus need only a linear number of parameters.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fundscope.llm.batches import lengths_to_offsets, offsets_to_segment_ids, ranges
from fundscope.llm.boosting import sigmoid


class SparseRows(NamedTuple):
    """A CSR matrix: row i is the slice bounds[i]:bounds[i + 1] of `features` and `values`."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        lengths = np.diff(self.bounds)[row_indices]
        entries = ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.features[entries], self.values[entries]
        )

    def sums(self, per_entry: np.ndarray) -> np.ndarray:
        """Sum each row's entries along the last axis."""
        non_empty = np.flatnonzero(np.diff(self.bounds))
        totals = np.zeros((*per_entry.shape[:-1], len(self.bounds) - 1))
        totals[..., non_empty] = np.add.reduceat(
            per_entry, self.bounds[non_empty], axis=-1
        )
        return totals


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch Adam with a learning rate that decays linearly to zero."""

    factors: int = 4
    steps: int = 600
    batch_rows: int = 128
    rate: float = 0.1
    weight_penalty: float = 1e-5
    factor_penalty: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: a bias, plus a weight and a column of latent `factors` per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = self.factors.take(rows.features, axis=1) * rows.values
        vector_sums = rows.sums(vectors)
        interactions = 0.5 * (vector_sums**2 - rows.sums(vectors**2)).sum(axis=0)
        linear_terms = rows.sums(self.weights[rows.features] * rows.values)
        return sigmoid(self.bias + linear_terms + interactions), vectors, vector_sums

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean logistic loss for the bias, weights and factors."""
        probs, vectors, vector_sums = self._forward(rows)
        errors = (probs - labels) / len(labels)
        row_ids = offsets_to_segment_ids(rows.bounds)
        weight_grads = errors[row_ids] * rows.values
        per_entry = [
            weight_grads,
            *((vector_sums.take(row_ids, axis=1) - vectors) * weight_grads),
        ]
        grads = np.array(
            [np.bincount(rows.features, g, len(self.weights)) for g in per_entry]
        )
        return [errors.sum(keepdims=True), grads[0], grads[1:]]


def fit_factorization_machine(
    rows: SparseRows,
    labels: np.ndarray,
    prior_scales: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Fit on class-balanced mini-batches. `prior_scales` holds the prior scale of each weight."""
    rng = np.random.default_rng(config.seed)
    factors = rng.normal(0, 0.01, (config.factors, len(prior_scales)))
    model = FactorizationMachine(np.zeros(1), np.zeros(len(prior_scales)), factors)
    parameters = model.bias, model.weights, model.factors
    penalties = 0, config.weight_penalty / prior_scales**2, config.factor_penalty
    step_scales = 1, prior_scales, 1
    moments = [np.zeros((2, *param.shape)) for param in parameters]
    class_indices = np.flatnonzero(labels), np.flatnonzero(~labels)
    for step in range(1, config.steps + 1):
        batch = np.concatenate(
            [rng.choice(idx, config.batch_rows // 2) for idx in class_indices]
        )
        grads = model.gradients(rows.take(batch), labels[batch])
        learning_rate = config.rate * (1 - (step - 1) / config.steps)
        for param, grad, penalty, scale, (first_moment, second_moment) in zip(
            parameters, grads, penalties, step_scales, moments
        ):
            grad = grad + penalty * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4
            param -= (
                learning_rate * scale * first_moment / (1 - 0.9**step) / denominator
            )
    return model
