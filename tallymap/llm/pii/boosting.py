"""Gradient-boosted trees for binary classification (Friedman, 2001), stored as arrays for batch inference in tasks."""

from dataclasses import dataclass

import numpy as np

from tallymap.llm.logistic import sigmoid

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row. Node ``n`` has children ``2n`` and ``2n + 1``; the root is 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Predict the uncalibrated log-odds of each row."""
        total = np.zeros(len(rows))
        row_idx = np.arange(len(rows))
        n_leaves = self.leaves.shape[1]
        for features, thresholds, leaves in (
            zip(self.features, self.thresholds, self.leaves) if len(rows) else ()
        ):
            node = np.ones(len(rows), np.int64)
            while node[0] < n_leaves:
                node = 2 * node + (rows[row_idx, features[node]] > thresholds[node])
            total += leaves[node - n_leaves]
        return total


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2_penalty: float = 1.0,
) -> BoostedTrees:
    """Fit boosted trees on the logistic loss, using feature quantiles as candidate split points."""
    bin_edges = np.quantile(rows, np.linspace(0, 1, _BINS), axis=0, method="lower").T
    bins = np.stack(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, rows.T)]
    )
    n_leaves = 2**depth
    row_idx = np.arange(len(rows))
    margin = np.zeros(len(rows))
    model = BoostedTrees(
        np.zeros((n_trees, n_leaves), np.int64),
        np.zeros((n_trees, n_leaves)),
        np.zeros((n_trees, n_leaves)),
    )
    for tree in range(n_trees):
        p = sigmoid(margin)
        derivatives, node = (labels - p, p * (1 - p)), np.ones(len(rows), np.int64)
        for level_start in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                bins + _BINS * (node - level_start),
                level_start,
                derivatives,
                l2_penalty,
            )
            model.features[tree, level_start : 2 * level_start] = feature
            model.thresholds[tree, level_start : 2 * level_start] = bin_edges[
                feature, split_bin
            ]
            node = 2 * node + (
                bins[feature[node - level_start], row_idx]
                > split_bin[node - level_start]
            )
        neg_gradient, hessian = (
            np.bincount(node - n_leaves, values, n_leaves) for values in derivatives
        )
        model.leaves[tree] = learning_rate * neg_gradient / (hessian + l2_penalty)
        margin += model.leaves[tree, node - n_leaves]
    return model


def _find_best_splits(
    node_bins: np.ndarray, n_nodes: int, derivatives: tuple, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as the feature and the last bin of the left child."""
    neg_gradient, hessian = (
        np.stack(
            [
                np.bincount(bins, values, n_nodes * _BINS).reshape(n_nodes, _BINS)
                for bins in node_bins
            ],
            1,
        ).cumsum(axis=2)
        for values in derivatives
    )
    right_neg_gradient = neg_gradient[..., -1:] - neg_gradient
    right_hessian = hessian[..., -1:] - hessian
    gain = neg_gradient**2 / (hessian + l2_penalty) + right_neg_gradient**2 / (
        right_hessian + l2_penalty
    )
    return np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), _BINS)
