"""Histogram-based gradient-boosted trees for predicting probabilities."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters. ``shrinkage`` is the L2 penalty on leaf values."""

    trees: int = 150
    depth: int = 4
    learning_rate: float = 0.1
    bins: int = 128
    min_leaf_rows: int = 5
    shrinkage: float = 1.0

    def __post_init__(self):
        if (
            min(
                self.trees,
                self.depth,
                self.learning_rate,
                self.bins - 1,
                self.shrinkage,
            )
            <= 0
        ):
            raise ValueError(
                "boosting needs two or more bins, and positive values otherwise"
            )


@dataclass(frozen=True)
class Forest:
    """Ensemble of complete binary trees, one array row per tree. Node i has children 2i+1 and 2i+2.

    A sample goes to the right child if its feature value exceeds the threshold. Nodes that do not
    split have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict probabilities with a level-by-level traversal vectorized over samples and trees."""
        num_trees, num_internal_nodes = self.features.shape
        tree_idx = np.arange(num_trees)
        sample_idx = np.arange(len(samples))[:, None]
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            goes_right = (
                samples[sample_idx, self.features[tree_idx, nodes]]
                > self.thresholds[tree_idx, nodes]
            )
            nodes = 2 * nodes + 1 + goes_right
        return _logistic(
            self.prior + self.leaves[tree_idx, nodes - num_internal_nodes].sum(axis=1)
        )


def grow_forest(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit an ensemble to labels in [0, 1] using log loss. With no samples, it predicts 0.5."""
    num_internal_nodes = 2**config.depth - 1
    forest = Forest(
        prior=float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))),
        features=np.zeros((config.trees, num_internal_nodes), np.intp),
        thresholds=np.full((config.trees, num_internal_nodes), np.inf),
        leaves=np.zeros((config.trees, num_internal_nodes + 1)),
    )
    if not len(samples):
        return forest
    bin_edges = np.array([_bin_edges(column, config.bins) for column in samples.T])
    binned = np.array(
        [
            edges.searchsorted(column)
            for edges, column in zip(bin_edges, samples.T, strict=True)
        ]
    )

    log_odds = np.full(len(samples), forest.prior)
    for tree_idx in range(config.trees):
        probabilities = _logistic(log_odds)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(samples), np.intp)
        for level_width in (2**level for level in range(config.depth)):
            feature, split_bin = _find_best_splits(
                binned, nodes, level_width, gradients, hessians, config
            )
            forest.features[tree_idx, level_width - 1 : 2 * level_width - 1] = feature
            forest.thresholds[tree_idx, level_width - 1 : 2 * level_width - 1] = (
                bin_edges[feature, split_bin]
            )
            nodes = 2 * nodes + (
                binned[feature[nodes], np.arange(len(samples))] > split_bin[nodes]
            )
        grad_sums, hess_sums = (
            np.bincount(nodes, v, num_internal_nodes + 1) for v in (gradients, hessians)
        )
        forest.leaves[tree_idx] = (
            -config.learning_rate * grad_sums / (hess_sums + config.shrinkage)
        )
        log_odds += forest.leaves[tree_idx, nodes]
    return forest


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper edges of quantile bins, midway between adjacent values. The last is infinite."""
    values = np.append(np.unique(column), np.inf)
    quantiles = np.quantile(
        column, np.arange(1, num_bins + 1) / num_bins, method="inverted_cdf"
    )
    return (quantiles + values[values.searchsorted(quantiles, side="right")]) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    level_width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histogram_indices = binned + nodes * config.bins
    histograms = [
        [
            np.bincount(indices, weights, level_width * config.bins)
            for indices in histogram_indices
        ]
        for weights in (gradients, hessians, None)
    ]
    left = np.reshape(histograms, (3, len(binned), level_width, config.bins)).cumsum(
        axis=-1
    )
    parent = left[..., -1:]
    right = parent - left

    def node_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.shrinkage)

    is_valid_split = np.minimum(left[2], right[2]) >= config.min_leaf_rows
    gains = np.where(
        is_valid_split, node_score(left) + node_score(right) - node_score(parent), 0
    )
    gains = gains.transpose(1, 0, 2).reshape(level_width, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), config.bins)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, config.bins - 1)
