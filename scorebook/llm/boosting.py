"""Gradient-boosted trees for binary classification, stored as plain arrays for batch inference."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``n`` has the children ``2n`` and ``2n + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds of the positive class for each row of features."""
        num_leaves = self.leaves.shape[1]
        values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        scores = np.zeros(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.ones(len(samples), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                node = 2 * node + (
                    values[row_offsets + features[node]] > thresholds[node]
                )
            scores += leaves[node - num_leaves]
        return scores


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    grad: np.ndarray,
    hess: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and bin with the highest split gain for each node in a tree level."""
    gains = []
    for column in bins:
        left_grad, left_hess = (
            np.bincount(node * _NUM_BINS + column, values, num_nodes * _NUM_BINS)
            .reshape(num_nodes, -1)
            .cumsum(1)
            for values in (grad, hess)
        )
        right_grad = left_grad[:, -1:] - left_grad
        right_hess = left_hess[:, -1:] - left_hess
        gains.append(left_grad**2 / (left_hess + 1) + right_grad**2 / (right_hess + 1))
    return np.divmod(np.hstack(gains).argmax(axis=1), _NUM_BINS)


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit by Newton boosting on logistic loss, with a seeded sample of half the features per tree."""
    edges = np.quantile(samples, np.linspace(0, 1, _NUM_BINS), axis=0, method="lower").T
    bins = np.array(
        [np.searchsorted(edge, column) for edge, column in zip(edges, samples.T)]
    )
    shape = (num_trees, 2**depth)
    rng = np.random.default_rng(0)
    model = BoostedTrees(
        np.zeros(shape, np.int64), np.zeros(shape, samples.dtype), np.zeros(shape)
    )
    log_odds = np.zeros(len(samples))
    row_indices = np.arange(len(samples))
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        prob = 0.5 + 0.5 * np.tanh(log_odds / 2)
        grad, hess = prob - labels, prob * (1 - prob)
        sampled_features = rng.permutation(len(bins))[: (len(bins) + 1) // 2]
        node, sampled_bins = np.zeros(len(samples), np.int64), bins[sampled_features]
        for num_nodes in 2 ** np.arange(depth):
            best_feature, best_bin = _find_best_splits(
                sampled_bins, node, num_nodes, grad, hess
            )
            features[num_nodes : 2 * num_nodes] = sampled_features[best_feature]
            thresholds[num_nodes : 2 * num_nodes] = edges[
                sampled_features[best_feature], best_bin
            ]
            node = 2 * node + (
                sampled_bins[best_feature[node], row_indices] > best_bin[node]
            )
        leaf_grad, leaf_hess = (
            np.bincount(node, weights, len(leaves)) for weights in (grad, hess)
        )
        leaves[:] = -learning_rate * leaf_grad / (leaf_hess + 1)
        log_odds += leaves[node]
    return model
