"""Gradient-boosted trees for binary classification, stored as NumPy arrays for inference inside a task.

Spark ML's boosted trees only predict on DataFrame rows. Extraction scores hundreds of nodes per page and needs
them grouped by page for decoding, so using Spark ML would require shuffling every node.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from faultlens.llm.training import sigmoid

_NUM_BINS = 32
_L2_PENALTY = 1.0
_ROW_SHARE, _FEATURE_SHARE = 0.4, 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees in heap order. A row goes right if its feature exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            total += leaves.take(_find_leaf_indices(rows, features, thresholds))
        return total


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 50,
    depth: int = 5,
    learning_rate: float = 0.35,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, subsampling rows and binned features for each tree."""
    rng = np.random.default_rng(0)
    bin_edges = np.column_stack([_compute_bin_edges(column) for column in rows.T])
    binned = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges.T, rows.T)]
    ).astype(np.uint8)
    log_odds, trees = np.zeros(len(rows)), []
    for _ in range(num_trees):
        row_idx = np.flatnonzero(rng.random(len(rows)) < _ROW_SHARE)
        col_idx = rng.permutation(rows.shape[1])[
            : int(np.ceil(rows.shape[1] * _FEATURE_SHARE))
        ]
        prob = sigmoid(log_odds[row_idx])
        splits, bins, leaves = _grow_tree(
            binned[row_idx][:, col_idx],
            labels[row_idx] - prob,
            prob * (1 - prob),
            depth,
        )
        features = col_idx[splits]
        thresholds = bin_edges[bins, col_idx[splits]]
        leaves = learning_rate * leaves
        log_odds += leaves[_find_leaf_indices(rows, features, thresholds)]
        trees.append((features, thresholds, leaves))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return each bin's inclusive upper edge. The last edge is infinite, so splitting there sends every row left."""
    edges = np.unique(values)
    if len(edges) >= _NUM_BINS:
        edges = np.unique(
            np.quantile(
                values, np.arange(_NUM_BINS - 1) / (_NUM_BINS - 1), method="lower"
            )
        )
    return np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray, neg_gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow a tree level by level. Return each internal node's split feature and last left bin, and the leaf values."""
    num_rows, num_features = binned.shape
    bin_ids = binned + _NUM_BINS * np.arange(num_features)
    node = np.zeros(num_rows, dtype=np.int64)
    best_splits = []
    hist_weights = [
        np.repeat(values, num_features) for values in (neg_gradients, hessians)
    ]
    for level in range(depth):
        keys, shape = (bin_ids + (node * num_features * _NUM_BINS)[:, None]).ravel(), (
            1 << level,
            num_features,
            _NUM_BINS,
        )
        left_grad, left_hess = (
            np.bincount(keys, values, np.prod(shape)).reshape(shape).cumsum(2)
            for values in hist_weights
        )
        right_grad = left_grad[..., -1:] - left_grad
        right_hess = left_hess[..., -1:] - left_hess
        gain = left_grad**2 / (left_hess + _L2_PENALTY) + right_grad**2 / (
            right_hess + _L2_PENALTY
        )
        best_splits.append(gain.reshape(1 << level, -1).argmax(axis=1))
        split_feature, split_bin = np.divmod(best_splits[-1][node], _NUM_BINS)
        node = 2 * node + (binned[np.arange(num_rows), split_feature] > split_bin)
    leaves = np.bincount(node, neg_gradients, 1 << depth) / (
        np.bincount(node, hessians, 1 << depth) + _L2_PENALTY
    )
    return *np.divmod(np.concatenate(best_splits), _NUM_BINS), leaves


def _find_leaf_indices(
    rows: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    values = rows.ravel()
    row_starts = np.arange(len(rows)) * rows.shape[1]
    node = np.zeros(len(rows), dtype=np.int64)
    for _ in range(len(features).bit_length()):
        node = (
            2 * node
            + 1
            + (values.take(row_starts + features.take(node)) > thresholds.take(node))
        )
    return node - len(features)
