"""Histogram-based gradient-boosted trees for binary classification, stored as three flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``ridge`` is the L2 penalty, which shrinks leaves with few samples towards zero."""

    trees: int = 40
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.25
    ridge: float = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of each array. The children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the threshold. A node that does not split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> BoostedTrees:
        """Minimise the logistic loss with Newton steps. Empty input gives a model with no trees that predicts 0.5."""
        num_trees = config.trees if len(labels) else 0
        num_splits = 2**config.depth - 1
        base_margin = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        model = cls(
            base_margin,
            np.zeros((num_trees, num_splits), np.intp),
            np.zeros((num_trees, num_splits)),
            np.zeros((num_trees, num_splits + 1)),
        )
        if not num_trees:
            return model

        bin_edges = np.array(
            [_compute_bin_edges(column, config.bins) for column in inputs.T]
        )
        binned = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, inputs.T)
            ]
        )
        row_indices = np.arange(len(labels))
        margins = np.full(len(labels), base_margin)
        for tree in range(num_trees):
            probs = _sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            node_indices = np.zeros(len(labels), np.intp)
            for num_nodes in 2 ** np.arange(config.depth):
                split_features, split_bins = _find_best_splits(
                    binned, node_indices, num_nodes, residuals, hessians, config
                )
                model.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = split_features
                model.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                    split_features, split_bins
                ]
                node_indices = 2 * node_indices + (
                    binned[split_features[node_indices], row_indices]
                    > split_bins[node_indices]
                )
            residual_sums, hessian_sums = (
                np.bincount(node_indices, weights, num_splits + 1)
                for weights in (residuals, hessians)
            )
            model.leaves[tree] = (
                config.learning_rate * residual_sums / (hessian_sums + config.ridge)
            )
            margins += model.leaves[tree, node_indices]
        return model

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorized over all rows and trees, one level per step."""
        num_trees, num_splits = self.features.shape
        tree_indices = np.arange(num_trees)
        row_indices = np.arange(len(inputs))[:, None]
        nodes = np.zeros((len(inputs), num_trees), np.intp)
        for _ in range(num_splits.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    inputs[row_indices, self.features[tree_indices, nodes]]
                    > self.thresholds[tree_indices, nodes]
                )
            )
        return _sigmoid(
            self.base + self.leaves[tree_indices, nodes - num_splits].sum(axis=1)
        )


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins. Each edge is halfway to the next distinct value; the last is infinite."""
    quantiles = np.quantile(
        values, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    distinct_values = np.append(np.unique(values), np.inf)
    return (
        quantiles
        + distinct_values[np.searchsorted(distinct_values, quantiles, "right")]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    node_indices: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left-side bin of the highest-gain split for each node in a tree level."""
    num_bins = config.bins
    histogram_indices = binned + node_indices * num_bins
    cum_residuals, cum_hessians = (
        np.stack(
            [
                np.bincount(indices, weights, num_nodes * num_bins).reshape(
                    num_nodes, num_bins
                )
                for indices in histogram_indices
            ],
            1,
        ).cumsum(axis=2)
        for weights in (residuals, hessians)
    )
    gain = cum_residuals**2 / (cum_hessians + config.ridge)
    gain += (cum_residuals[..., -1:] - cum_residuals) ** 2 / (
        cum_hessians[..., -1:] - cum_hessians + config.ridge
    )
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), num_bins)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
