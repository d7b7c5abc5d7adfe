"""Gradient-boosted trees for binary classification, small enough to serialize with each task."""

from dataclasses import dataclass

import numpy as np

from reelfit.llm.training import sigmoid

_N_BINS = 32
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node ``i`` has children ``2i`` and ``2i + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        n_leaves = self.leaves.shape[1]
        rows = np.arange(len(inputs))
        total = np.zeros(len(inputs))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.ones(len(inputs), int)
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (inputs[rows, features[node]] > thresholds[node])
            total += leaves[node - n_leaves]
        return total


def fit_boosted_trees(
    inputs: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 50,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss, choosing splits from quantile histograms."""
    bin_edges = np.quantile(
        inputs, np.arange(1, _N_BINS + 1) / _N_BINS, axis=0, method="lower"
    ).T
    bins = np.column_stack(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, inputs.T)]
    )
    n_leaves = 1 << depth
    rows = np.arange(len(inputs))
    trees = BoostedTrees(
        *(np.zeros((n_trees, n_leaves), dtype) for dtype in (int, float, float))
    )
    margins = np.zeros(len(inputs))
    for features, thresholds, leaves in zip(
        trees.features, trees.thresholds, trees.leaves
    ):
        probabilities = sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        node = np.zeros(len(inputs), int)
        for n_nodes in (1 << level for level in range(depth)):
            feature, split_bin = _find_best_splits(
                bins, node, n_nodes, residuals, hessians
            )
            features[n_nodes : 2 * n_nodes] = feature
            thresholds[n_nodes : 2 * n_nodes] = bin_edges[feature, split_bin]
            node = 2 * node + (bins[rows, feature[node]] > split_bin[node])
        residual_sum, hessian_sum = (
            np.bincount(node, weights, n_leaves) for weights in (residuals, hessians)
        )
        leaves[:] = learning_rate * residual_sum / (hessian_sum + _LEAF_L2_PENALTY)
        margins += leaves[node]
    return trees


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    n_features = bins.shape[1]
    hist_idx = (
        (node[:, None] * n_features + np.arange(n_features)) * _N_BINS + bins
    ).ravel()
    cum_residual, cum_hessian = (
        np.bincount(
            hist_idx, np.repeat(weights, n_features), n_nodes * n_features * _N_BINS
        )
        .reshape(n_nodes, n_features, _N_BINS)
        .cumsum(axis=2)
        for weights in (residuals, hessians)
    )
    left_gain = cum_residual**2 / (cum_hessian + _LEAF_L2_PENALTY)
    right_gain = (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + _LEAF_L2_PENALTY
    )
    return np.divmod(
        (left_gain + right_gain).reshape(n_nodes, -1).argmax(axis=1), _N_BINS
    )
