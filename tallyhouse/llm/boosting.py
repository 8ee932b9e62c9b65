"""Histogram-based gradient-boosted decision trees with logistic loss (Friedman, 2001).

Trees are stored as plain arrays, so a task can score the document nodes it has just parsed without
converting them to Spark rows. Feature matrices have shape ``(n_features, n_samples)``.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from tallyhouse.llm.ordinal import logistic

_BINS = 32
_LEARNING_RATE = 0.3
_L2_REGULARIZATION = 2.0
_EXAMPLES_PER_TREE = 12_000
_FEATURE_FRACTION = 0.5


class Tree(NamedTuple):
    """A complete binary decision tree stored as arrays.

    Node ``n`` routes values above its split threshold to child ``2n + 2``, others to ``2n + 1``.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        values = matrix.ravel()
        sample_idx = np.arange(matrix.shape[1])
        offsets = self.features * len(sample_idx)
        node = np.zeros(len(sample_idx), np.intp)
        for _ in range(len(self.cuts).bit_length()):
            node += (
                node
                + 1
                + (values.take(offsets.take(node) + sample_idx) > self.cuts.take(node))
            )
        return self.leaves.take(node - len(self.cuts))


@dataclass(frozen=True)
class BoostedTrees:
    trees: list[Tree]

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        return sum(
            (tree.predict(matrix) for tree in self.trees), np.zeros(matrix.shape[1])
        )

    @classmethod
    def fit(
        cls, matrix: np.ndarray, labels: np.ndarray, n_trees: int = 60, depth: int = 6
    ) -> Self:
        """Fit each tree on a random feature subset and a sample weighted toward large residuals."""
        rng = np.random.default_rng(0)
        binning_sample = matrix[:, :: max(len(labels) // _EXAMPLES_PER_TREE, 1)]
        edges = np.array([_compute_bin_edges(values) for values in binning_sample])
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, matrix)], np.uint8
        )
        scores, trees = np.zeros(len(labels)), []
        for _ in range(n_trees):
            probs = logistic(scores)
            residuals = labels - probs
            weights = np.abs(residuals) + np.abs(residuals).mean() + 1e-12
            sampling_probs = np.minimum(weights * _EXAMPLES_PER_TREE / weights.sum(), 1)
            sample_idx = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
            feature_idx = rng.permutation(len(matrix))[
                : int(np.ceil(_FEATURE_FRACTION * len(matrix)))
            ]
            grad_hess = (
                np.array([residuals, probs * (1 - probs)])[:, sample_idx]
                / sampling_probs[sample_idx]
            )
            features, split_bins, leaves = _grow_tree(
                bins[feature_idx][:, sample_idx], grad_hess, depth
            )
            trees.append(
                Tree(
                    feature_idx[features],
                    edges[feature_idx[features], split_bins],
                    leaves,
                )
            )
            scores += trees[-1].predict(matrix)
        return cls(trees)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges: quantiles, or all distinct values for a low-cardinality feature."""
    distinct = np.unique(values)
    candidates = distinct if len(distinct) < _BINS else values
    edges = np.quantile(candidates, np.linspace(0, 1, _BINS - 1), method="lower")
    return np.append(edges, np.float32(np.inf))


def _grow_tree(
    bins: np.ndarray, grad_hess: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow a tree and return its split features, split bins and leaf values (Newton steps).

    A split bin is the last bin routed to the left child. ``grad_hess`` holds the negative gradient
    and the Hessian of the loss for each sample.
    """
    n_features, n_samples = bins.shape
    offset_bins = bins + _BINS * np.arange(n_features)[:, None]
    weights = np.tile(grad_hess, n_features)
    node, features, split_bins = np.zeros(n_samples, np.intp), [], []
    for level in range(depth):
        shape = (2**level, n_features, _BINS)
        hist_idx = (offset_bins + node * n_features * _BINS).ravel()
        hist = np.array(
            [
                np.bincount(hist_idx, row, np.prod(shape)).reshape(shape)
                for row in weights
            ]
        )
        left = hist.cumsum(axis=-1)
        right = left[..., -1:] - left
        gain = sum(
            grad**2 / (hess + _L2_REGULARIZATION) for grad, hess in (left, right)
        )
        feature, split_bin = np.divmod(gain.reshape(2**level, -1).argmax(axis=1), _BINS)
        node = 2 * node + (bins[feature[node], np.arange(n_samples)] > split_bin[node])
        features.append(feature)
        split_bins.append(split_bin)
    grad, hess = (np.bincount(node, row, 2**depth) for row in grad_hess)
    leaves = _LEARNING_RATE * np.clip(grad / (hess + _L2_REGULARIZATION), -4, 4)
    return np.concatenate(features), np.concatenate(split_bins), leaves
