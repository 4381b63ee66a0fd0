"""Histogram-based gradient-boosted decision trees with logistic loss and Newton steps (Friedman, 2001).

The model is stored as a few arrays so that each task can score a text's candidates locally. Scoring them as
DataFrame rows would require a shuffle to join every text back to its spans.
"""

from dataclasses import dataclass

import numpy as np

from clearloom.llm.calibration import sigmoid

_BINS = 32
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, stored one per array row.

    At node n, values above the threshold go to child 2n + 1 and all others go to child 2n.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        tree_idx = np.arange(len(self.leaves))
        num_leaves = self.leaves.shape[1]
        nodes = np.ones((len(samples), len(tree_idx)), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[tree_idx, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[tree_idx, nodes])
        return self.leaves[tree_idx, nodes - num_leaves].sum(axis=1)


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 40,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> Forest:
    num_samples, num_features = samples.shape
    edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.column_stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    flat_bins = bins + np.arange(num_features) * _BINS
    num_leaves = 2**depth
    forest = Forest(
        np.zeros((num_trees, num_leaves), np.int64),
        np.zeros((num_trees, num_leaves)),
        np.zeros((num_trees, num_leaves)),
    )
    margins = np.zeros(num_samples)
    for tree in range(num_trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        weights = [np.repeat(values, num_features) for values in (residuals, hessians)]
        nodes = np.zeros(num_samples, np.int64)
        for num_nodes in (2**level for level in range(depth)):
            hist_idx = (nodes[:, None] * num_features * _BINS + flat_bins).ravel()
            split_feature, split_bin = _find_best_splits(
                hist_idx, weights, num_nodes, num_features
            )
            forest.features[tree, num_nodes : 2 * num_nodes] = split_feature
            forest.thresholds[tree, num_nodes : 2 * num_nodes] = edges[
                split_feature, split_bin
            ]
            nodes = 2 * nodes + (
                bins[np.arange(num_samples), split_feature[nodes]] > split_bin[nodes]
            )
        steps = np.bincount(nodes, residuals, num_leaves) / (
            np.bincount(nodes, hessians, num_leaves) + _LEAF_PENALTY
        )
        forest.leaves[tree] = learning_rate * steps
        margins += forest.leaves[tree, nodes]
    return forest


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return each bin's inclusive upper edge. The last bin is unbounded, so splitting on it sends all samples left."""
    return np.append(
        np.quantile(np.unique(column), np.linspace(0, 1, _BINS - 1), method="lower"),
        np.inf,
    )


def _find_best_splits(
    hist_idx: np.ndarray, weights: list[np.ndarray], num_nodes: int, num_features: int
) -> tuple[np.ndarray, ...]:
    """Return each node's highest-gain split as a feature index and the last bin of the left child."""
    cum_residual, cum_hessian = (
        np.bincount(hist_idx, values, num_nodes * num_features * _BINS)
        .reshape(num_nodes, num_features, _BINS)
        .cumsum(axis=2)
        for values in weights
    )
    left_gain = cum_residual**2 / (cum_hessian + _LEAF_PENALTY)
    right_gain = (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + _LEAF_PENALTY
    )
    return np.divmod(
        (left_gain + right_gain).reshape(num_nodes, -1).argmax(axis=1), _BINS
    )
