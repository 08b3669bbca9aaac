"""Gradient-boosted trees for binary classification on small non-negative integer features.

The fitted model is three small arrays, so a task can detect and score spans in a single pass.
Spark ML's trees would need one row per span and a shuffle to regroup the spans by document.
"""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 64


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. The root is 1; node n has children 2n and 2n + 1."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of features."""
        tree_indices = np.arange(len(self.leaf))
        num_leaves = self.leaf.shape[1]
        node = np.ones((len(features), len(tree_indices)), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            value = np.take_along_axis(
                features, self.feature[tree_indices, node], axis=1
            )
            node = 2 * node + (
                np.minimum(value, NUM_BINS - 1) > self.threshold[tree_indices, node]
            )
        return self.leaf[tree_indices, node - num_leaves].sum(axis=1)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2_penalty: float = 1.0,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, using histogram-based split finding."""
    features, num_leaves = np.minimum(features, NUM_BINS - 1), 1 << depth
    model = BoostedTrees(
        *(np.zeros((trees, num_leaves), dtype) for dtype in (int, int, float))
    )
    bin_indices = features + NUM_BINS * np.arange(features.shape[1])
    margins = np.zeros(len(features))
    for tree in range(trees):
        probs = sigmoid(margins)
        derivatives = labels - probs, probs * (1 - probs)
        hist_weights = [
            np.repeat(derivative, features.shape[1]) for derivative in derivatives
        ]
        node = np.ones(len(features), np.int64)
        for level_size in (1 << np.arange(depth)).tolist():
            hist_shape = level_size, features.shape[1], NUM_BINS
            hist_indices = (
                bin_indices + (node[:, None] - level_size) * hist_shape[1] * NUM_BINS
            ).ravel()
            neg_grad, hessian = (
                np.bincount(hist_indices, weights, np.prod(hist_shape))
                .reshape(hist_shape)
                .cumsum(axis=2)
                for weights in hist_weights
            )
            right_gain = (neg_grad[..., -1:] - neg_grad) ** 2 / (
                hessian[..., -1:] - hessian + l2_penalty
            )
            best_split = (
                (neg_grad**2 / (hessian + l2_penalty) + right_gain)
                .reshape(level_size, -1)
                .argmax(axis=1)
            )
            level_nodes = tree, slice(level_size, 2 * level_size)
            model.feature[level_nodes], model.threshold[level_nodes] = np.divmod(
                best_split, NUM_BINS
            )
            value = features[np.arange(len(features)), model.feature[tree, node]]
            node = 2 * node + (value > model.threshold[tree, node])
        neg_grad, hessian = (
            np.bincount(node - num_leaves, derivative, num_leaves)
            for derivative in derivatives
        )
        model.leaf[tree] = learning_rate * neg_grad / (hessian + l2_penalty)
        margins += model.leaf[tree, node - num_leaves]
    return model


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds (Platt, 1999)."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    step = np.ones(2)
    while np.abs(step).max() > 1e-6:
        probs = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
        coefficients += step
    return float(coefficients[0]), float(coefficients[1])
