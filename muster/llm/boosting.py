"""Gradient-boosted trees with isotonic calibration, for a bounded sample of dense features.

The fitted model is a few small arrays, so a batch can be featurised and scored in the same task.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_N_BINS = 64
_L2 = 1.0
_MIN_LEAF_ROWS = 3


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees fitted with logistic loss, stored one per array row in heap order."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        y: np.ndarray,
        n_trees: int,
        depth: int,
        learning_rate: float = 0.2,
    ) -> Self:
        """Fit by Newton boosting, finding splits from quantile histograms of each feature."""
        edges = np.array([_compute_bin_edges(values) for values in x.T])
        bins = np.array([np.searchsorted(*pair) for pair in zip(edges, x.T)])
        bias = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        features, split_bins = np.zeros((2, n_trees, 2**depth - 1), np.int64)
        leaves = np.zeros((n_trees, 2**depth))
        margins = np.full(len(y), bias)
        rows = np.arange(len(y))
        for tree in range(n_trees):
            p = 1 / (1 + np.exp(-margins))
            residual, hessian, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
            for level in range(depth):
                feature, split_bin = _find_best_splits(
                    bins, node, 2**level, residual, hessian
                )
                level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
                features[tree, level_nodes], split_bins[tree, level_nodes] = (
                    feature,
                    split_bin,
                )
                node = 2 * node + (bins[feature[node], rows] > split_bin[node])
            sums = (
                np.bincount(node, values, 2**depth) for values in (residual, hessian)
            )
            leaves[tree] = learning_rate * next(sums) / (next(sums) + _L2)
            margins += leaves[tree, node]
        return cls(bias, features, edges[features, split_bins], leaves)

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row."""
        trees = np.arange(len(self.leaves))
        rows = np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(self.features.shape[1].bit_length()):
            goes_right = (
                x[rows, self.features[trees, node]] > self.thresholds[trees, node]
            )
            node = 2 * node + 1 + goes_right
        return self.bias + self.leaves[trees, node - self.features.shape[1]].sum(axis=1)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges at midpoints between distinct values, padded with infinity."""
    distinct = np.unique(values).astype(float)
    edges = np.full(_N_BINS, np.inf)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    n_edges = min(len(midpoints), _N_BINS - 1)
    edges[:n_edges] = midpoints[
        np.linspace(0, len(midpoints) - 1, n_edges).round().astype(int)
    ]
    return edges


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residual: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and last left-side bin. With no gain, all rows go left."""
    histograms = [
        [
            np.bincount(flat_bins, values, n_nodes * _N_BINS)
            for values in (residual, hessian, None)
        ]
        for flat_bins in bins + node * _N_BINS
    ]
    left = (
        np.reshape(histograms, (-1, 3, n_nodes, _N_BINS))
        .transpose(1, 2, 0, 3)
        .cumsum(axis=3)
    )
    right = left[..., -1:] - left
    gain = left[0] ** 2 / (left[1] + _L2) + right[0] ** 2 / (right[1] + _L2)
    gain[..., :-1][np.minimum(left[2], right[2])[..., :-1] < _MIN_LEAF_ROWS] = -np.inf
    return np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), _N_BINS)


def fit_isotonic_curve(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators and return each block's mean `x` and fitted value, both ascending."""
    values, inverse, counts = np.unique(x, return_inverse=True, return_counts=True)
    blocks = []
    for n, sum_x, sum_y in zip(counts, values * counts, np.bincount(inverse, y)):
        while blocks and blocks[-1][2] * n >= sum_y * blocks[-1][0]:
            n, sum_x, sum_y = (a + b for a, b in zip(blocks.pop(), (n, sum_x, sum_y)))
        blocks.append((n, sum_x, sum_y))
    n, sum_x, sum_y = np.array(blocks, float).reshape(-1, 3).T
    return sum_x / n, sum_y / n


@dataclass(frozen=True)
class CalibratedTrees:
    """One model per fold, with an isotonic calibration curve fitted on out-of-fold margins."""

    models: list[BoostedTrees]
    knots: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls, x: np.ndarray, y: np.ndarray, n_trees: int, depth: int, n_folds: int = 3
    ) -> Self:
        """Fit on stratified round-robin folds. With no training rows, every probability is 0.5."""
        folds = np.argsort(np.argsort(y, kind="stable")) % n_folds
        models, oof_margins = [], np.zeros(len(y))
        for fold in range(n_folds):
            models.append(
                BoostedTrees.fit(x[folds != fold], y[folds != fold], n_trees, depth)
            )
            oof_margins[folds == fold] = models[-1].margins(x[folds == fold])
        curve = (
            fit_isotonic_curve(oof_margins, y)
            if len(y)
            else (np.zeros(1), np.full(1, 0.5))
        )
        return cls(models, *curve)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return each row's probability by calibrating the mean margin of the fold models."""
        margins = np.mean([model.margins(x) for model in self.models], axis=0)
        return np.interp(margins, self.knots, self.probabilities)
