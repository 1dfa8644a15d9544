"""Gradient-boosted trees for binary classification, applied inside the task that parses a page.

A page's nodes are already in memory and must be classified jointly. A model that scores one
DataFrame row at a time would require shuffling every node. Feature matrices have shape
(features, examples).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from offblock.llm.classifiers.examples import sigmoid


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters."""

    trees: int = 80
    depth: int = 5
    bins: int = 32
    learning_rate: float = 0.2
    leaf_penalty: float = 2.0
    examples_per_tree: int = 8000
    seed: int = 0


class Tree(NamedTuple):
    """A complete binary tree, indexed from 1. Values above node n's threshold go to node 2n + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf value for each example."""
        example_indices = np.arange(matrix.shape[1])
        nodes = np.ones_like(example_indices)
        for _ in range(len(self.leaves).bit_length() - 1):
            nodes = 2 * nodes + (
                matrix[self.features[nodes], example_indices] > self.thresholds[nodes]
            )
        return self.leaves[nodes - len(self.leaves)]


def predict_logits(trees: list[Tree], matrix: np.ndarray) -> np.ndarray:
    """Return the ensemble's log-odds for each example."""
    return sum((tree.predict(matrix) for tree in trees), np.zeros(matrix.shape[1]))


def fit_boosted_trees(
    matrix: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> list[Tree]:
    """Fit trees sequentially to minimise logistic loss, using Newton steps as leaf values.

    Each tree is trained on a weighted sample that favours examples with large gradients.
    """
    rng = np.random.default_rng(settings.seed)
    bin_edges = np.array([_compute_bin_edges(row, settings.bins) for row in matrix])
    binned = np.array(list(map(np.searchsorted, bin_edges, matrix)), np.uint8)
    trees, logits = [], np.zeros(len(labels))
    for _ in range(settings.trees):
        predicted = sigmoid(logits)
        derivatives = np.array([predicted - labels, predicted * (1 - predicted)])
        importance = np.abs(derivatives[0]) + np.abs(derivatives[0]).mean() + 1e-9
        sample_probs = np.minimum(
            settings.examples_per_tree * importance / importance.sum(), 1
        )
        sampled = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        weighted_derivatives = derivatives[:, sampled] / sample_probs[sampled]
        trees.append(
            _grow(binned[:, sampled], weighted_derivatives, bin_edges, settings)
        )
        logits += trees[-1].predict(matrix)
    return trees


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return a feature's upper bin edges, midway between values. The last bin is unbounded."""
    distinct = np.append(np.unique(values), np.inf)
    quantile_input = distinct[:-1] if len(distinct) <= num_bins else values
    quantiles = np.quantile(
        quantile_input, np.linspace(0, 1, num_bins), method="nearest"
    )
    return (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2


def _grow(
    binned: np.ndarray,
    derivatives: np.ndarray,
    bin_edges: np.ndarray,
    settings: BoostingSettings,
) -> Tree:
    num_leaves = 2**settings.depth
    num_bins = settings.bins
    features = np.zeros(num_leaves, int)
    split_bins = np.zeros(num_leaves, int)
    example_indices = np.arange(binned.shape[1])
    nodes = np.ones_like(example_indices)
    for width in 2 ** np.arange(settings.depth):
        bin_ids = (nodes - width) * num_bins + binned
        histograms = np.array(
            [
                np.bincount(ids, deriv, width * num_bins)
                for deriv in derivatives
                for ids in bin_ids
            ]
        )
        left_sums = histograms.reshape(2, len(binned), width, num_bins).cumsum(axis=-1)
        child_sums = (left_sums, left_sums[..., -1:] - left_sums)
        gain = sum(
            gradient**2 / (hessian + settings.leaf_penalty)
            for gradient, hessian in child_sums
        )
        best_splits = gain.transpose(1, 0, 2).reshape(width, -1).argmax(axis=1)
        features[width : 2 * width], split_bins[width : 2 * width] = np.divmod(
            best_splits, num_bins
        )
        nodes = 2 * nodes + (
            binned[features[nodes], example_indices] > split_bins[nodes]
        )
    gradient, hessian = (
        np.bincount(nodes - num_leaves, deriv, num_leaves) for deriv in derivatives
    )
    leaf_values = -settings.learning_rate * gradient / (hessian + settings.leaf_penalty)
    return Tree(features, bin_edges[features, split_bins], leaf_values)
