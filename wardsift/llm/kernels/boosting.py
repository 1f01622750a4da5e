"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BINS = 128
_LEARNING_RATE = 0.2
_L2_PENALTY = 1.0


class Forest(NamedTuple):
    """Complete binary trees, one per array row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes to the right child if its feature value exceeds the threshold. Nodes that do not
    split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees one level at a time."""
        tree_idx = np.arange(len(self.leaves))
        n_leaves = self.leaves.shape[1]
        nodes = np.zeros((len(samples), len(tree_idx)), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[tree_idx, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_idx, nodes])
        return logistic(
            self.bias + self.leaves[tree_idx, nodes - (n_leaves - 1)].sum(axis=1)
        )


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def prior_log_odds(positives: float, total: float) -> float:
    """Return Laplace-smoothed positive-class log-odds: always finite, and 0 with no samples."""
    return float(np.log((positives + 1) / (total - positives + 1)))


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, trees: int, depth: int
) -> Forest:
    """Minimize logistic loss with Newton boosting, growing each tree level by level."""
    n_internal_nodes = 2**depth - 1
    forest = Forest(
        prior_log_odds(labels.sum(), len(labels)),
        np.zeros((trees, n_internal_nodes), np.int64),
        np.full((trees, n_internal_nodes), np.inf),
        np.zeros((trees, n_internal_nodes + 1)),
    )
    if not len(labels):
        return forest
    bin_edges = np.stack([_compute_bin_edges(column) for column in samples.T])
    bins = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )

    margins = np.full(len(labels), forest.bias)
    sample_idx = np.arange(len(labels))
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        probs = logistic(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        nodes = np.zeros(len(labels), np.int64)
        for n_nodes in 2 ** np.arange(depth):
            split_feature, split_bin = _find_best_splits(
                bins, nodes, n_nodes, gradients, hessians
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            features[level], thresholds[level] = (
                split_feature,
                bin_edges[split_feature, split_bin],
            )
            nodes = 2 * nodes + (
                bins[split_feature[nodes], sample_idx] > split_bin[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, values, len(leaves)) for values in (gradients, hessians)
        )
        leaves[:] = -_LEARNING_RATE * grad_sum / (hess_sum + _L2_PENALTY)
        margins += leaves[nodes]
    return forest


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two observed values."""
    values = np.append(np.unique(column).astype(np.float64), np.inf)
    quantiles = np.quantile(column, np.linspace(0, 1, _BINS), method="lower")
    lower_idx = np.searchsorted(values, quantiles)
    return (values[lower_idx] + values[lower_idx + 1]) / 2


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level as (feature, last left-child bin).

    Splitting at the final bin sends all samples left, so it is chosen when no split improves gain.
    """
    flat_idx = bins + nodes * _BINS

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = np.stack(
            [np.bincount(idx, values, n_nodes * _BINS) for idx in flat_idx]
        )
        return (
            histograms.reshape(len(bins), n_nodes, _BINS).swapaxes(0, 1).cumsum(axis=2)
        )

    grad_left = build_cumulative_histograms(gradients)
    hess_left = build_cumulative_histograms(hessians)
    gains = grad_left**2 / (hess_left + _L2_PENALTY)
    gains += (grad_left[..., -1:] - grad_left) ** 2 / (
        hess_left[..., -1:] - hess_left + _L2_PENALTY
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _BINS)
