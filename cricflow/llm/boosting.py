"""Gradient-boosted trees with monotonic constraints, flattened into arrays of nodes."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2 = 1.0
_MIN_CHILD_HESSIAN = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order: node ``n`` has children ``2n + 1`` and ``2n + 2``.

    ``features`` and ``thresholds`` hold one row of internal nodes per tree, and ``leaves`` one row
    of leaf values. Values above the threshold go right; a node with no split sends all rows left.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        directions: Sequence[int],
        trees: int = 100,
        depth: int = 4,
        learning_rate: float = 0.1,
    ) -> "BoostedTrees":
        """Fit a binary classifier on 0/1 labels using Newton boosting with logistic loss.

        ``directions`` sets the monotonic constraint for each feature: 1 for non-decreasing,
        -1 for non-increasing and 0 for unconstrained.
        """
        edges = np.array([_compute_bin_edges(values) for values in rows.T])
        bins = np.column_stack(
            [np.searchsorted(e, values) for e, values in zip(edges, rows.T)]
        )
        margins, fitted_trees = np.zeros(len(rows)), []
        for _ in range(trees):
            probs = _sigmoid(margins)
            gradients = probs - labels
            hessians = probs * (1 - probs)
            features, split_bins, leaves, leaf_ids = _grow_tree(
                bins, gradients, hessians, directions, depth
            )
            margins += learning_rate * leaves[leaf_ids]
            fitted_trees.append(
                (features, edges[features, split_bins], learning_rate * leaves)
            )
        return cls(*map(np.array, zip(*fitted_trees)))

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorized over rows and trees at each level."""
        num_trees, num_internal = self.features.shape
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(rows), num_trees), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(self.leaves[tree_ids, nodes - num_internal].sum(axis=1))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute bin edges midway between observed values, at quantiles and in the widest gaps."""
    sorted_values = np.sort(values)
    gaps = np.diff(sorted_values)
    candidates = np.flatnonzero(gaps)
    quantiles = candidates[:: len(candidates) // (_NUM_BINS * 3 // 4) + 1]
    widest = candidates[
        np.argsort(-gaps[candidates], stable=True)[: _NUM_BINS // 4 - 1]
    ]
    selected = np.union1d(quantiles, widest)
    edges = sorted_values[selected] + gaps[selected] / 2
    return np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    directions: Sequence[int],
    depth: int,
) -> tuple[np.ndarray, ...]:
    """Grow one tree and return its split features, split bins, leaf values and each row's leaf.

    Each node's value is clipped to its bounds. A split on a constrained feature must produce child
    values in the required order, and their midpoint then bounds the values in both subtrees.
    """
    num_rows, num_features = bins.shape
    directions = np.array(directions)
    features, split_bins = [], []
    row_nodes = np.zeros(num_rows, np.int64)
    values = np.zeros(1)
    lower = np.array([-np.inf])
    upper = np.array([np.inf])
    for level in range(depth):
        nodes = np.arange(2**level)
        hist_indices = (
            (row_nodes[:, None] * num_features + np.arange(num_features)) * _NUM_BINS
            + bins
        ).ravel()
        grad_sums, hess_sums = (
            _compute_split_sums(hist_indices, x, len(nodes), num_features)
            for x in (gradients, hessians)
        )
        child_values = np.clip(
            -grad_sums / (hess_sums + _L2), lower[:, None], upper[:, None]
        )
        gains = -(
            grad_sums * child_values + (hess_sums + _L2) * child_values**2 / 2
        ).sum(axis=0)

        # The last candidate sends every row left and serves as the no-split baseline.
        is_monotonic = (child_values[1] - child_values[0]) * directions.repeat(
            _NUM_BINS
        ) >= 0
        is_allowed = is_monotonic & (hess_sums.min(axis=0) >= _MIN_CHILD_HESSIAN)
        is_allowed[:, -1] = True
        child_values[1, :, -1] = child_values[0, :, -1]
        best_split = np.where(is_allowed, gains, -np.inf).argmax(axis=1)
        feature, split_bin = np.divmod(best_split, _NUM_BINS)
        features.append(feature)
        split_bins.append(split_bin)

        values = child_values[:, nodes, best_split].T.ravel()
        midpoints = values.reshape(-1, 2).mean(axis=1).repeat(2)
        constraint_signs = np.outer(directions[feature], [-1, 1]).ravel()
        lower = np.where(constraint_signs > 0, midpoints, lower.repeat(2))
        upper = np.where(constraint_signs < 0, midpoints, upper.repeat(2))
        row_nodes = 2 * row_nodes + (
            bins[np.arange(num_rows), feature[row_nodes]] > split_bin[row_nodes]
        )
    return np.concatenate(features), np.concatenate(split_bins), values, row_nodes


def _compute_split_sums(
    hist_indices: np.ndarray, weights: np.ndarray, num_nodes: int, num_features: int
) -> np.ndarray:
    """Sum weights left and right of each candidate split, by side, node and (feature, bin)."""
    histogram = np.bincount(
        hist_indices, weights.repeat(num_features), num_nodes * num_features * _NUM_BINS
    )
    left_sums = histogram.reshape(num_nodes, num_features, _NUM_BINS).cumsum(axis=2)
    return np.stack([left_sums, left_sums[..., -1:] - left_sums]).reshape(
        2, num_nodes, -1
    )
