"""Gradient-boosted trees with monotonic constraints (unsupported in Spark ML), stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from flowsieve.llm.learning import prior_log_odds, sigmoid

NUM_TREES = 40
MAX_DEPTH = 3
NUM_BINS = 64
LEARNING_RATE = 0.3
L2 = 1.0
MIN_GAIN = 0.1


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose nodes route a row to ``left``, or to ``left + 1`` if ``feature`` exceeds ``threshold``.

    A leaf is its own left child and has an infinite threshold, so traversal is vectorised over all rows and trees.
    """

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def train(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        directions: Sequence[int],
        num_trees: int = NUM_TREES,
        depth: int = MAX_DEPTH,
    ) -> "BoostedTrees":
        """Fit the log odds of label 1: non-decreasing in features with direction 1, non-increasing with -1."""
        booster = _TreeBooster(
            features, np.array(directions), prior_log_odds(labels, weights, usual=1)
        )
        roots = [booster.add_tree(labels, weights, depth) for _ in range(num_trees)]
        return cls(
            booster.base, depth, np.array(roots), *map(np.array, zip(*booster.nodes))
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
        return sigmoid(self.base + self.value[nodes].sum(axis=1))


class _TreeBooster:
    """Fits trees sequentially using Newton steps on the logistic loss and histogram-based split finding."""

    def __init__(self, features: np.ndarray, directions: np.ndarray, base: float):
        self.matrix = features
        self.directions = directions
        self.base = base
        ranks = np.array(
            [np.sort(column).searchsorted(column) for column in features.T]
        )
        self.bins = ranks * NUM_BINS // max(len(features), 1)
        self.log_odds = np.full(len(features), base)
        self.nodes = []

    def add_tree(self, labels: np.ndarray, weights: np.ndarray, depth: int) -> int:
        predicted = sigmoid(self.log_odds)
        root = len(self.nodes)
        grad_stats = weights * np.array(
            [labels - predicted, predicted * (1 - predicted)]
        )
        self.nodes.append(None)
        self._grow(root, np.arange(len(labels)), grad_stats, depth, (-np.inf, np.inf))
        return root

    def _grow(
        self,
        node: int,
        rows: np.ndarray,
        grad_stats: np.ndarray,
        depth: int,
        bounds: tuple[float, float],
    ) -> None:
        """Build the subtree rooted at ``node``, keeping its unscaled leaf values within ``bounds``."""
        split = self._best_split(rows, grad_stats, bounds) if depth else None
        if split is None:
            value = (
                LEARNING_RATE
                * _newton_step(*grad_stats[:, rows].sum(axis=1), bounds)[0]
            )
            self.nodes[node] = (0, np.inf, node, value)
            self.log_odds[rows] += value
            return
        feature, split_bin, midpoint = split
        left_mask = self.bins[feature, rows] <= split_bin
        left = len(self.nodes)
        values = self.matrix[rows, feature]
        self.nodes[node] = (
            feature,
            (values[left_mask].max() + values[~left_mask].min()) / 2,
            left,
            0.0,
        )
        self.nodes += [None, None]

        # Bounding both subtrees at the midpoint preserves monotonicity through any further splits.
        lower = (bounds[0], midpoint)
        upper = (midpoint, bounds[1])
        child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
            self.directions[feature]
        ]
        self._grow(left, rows[left_mask], grad_stats, depth - 1, child_bounds[0])
        self._grow(left + 1, rows[~left_mask], grad_stats, depth - 1, child_bounds[1])

    def _best_split(
        self, rows: np.ndarray, grad_stats: np.ndarray, bounds: tuple[float, float]
    ) -> tuple | None:
        """Return the best split's feature, last left bin and mean child value, or None if its gain is too low."""
        node_stats = grad_stats[:, rows]
        left = np.array(
            [
                [np.bincount(bins, stat, NUM_BINS) for bins in self.bins[:, rows]]
                for stat in node_stats
            ]
        ).cumsum(axis=2)
        (left_value, left_gain), (right_value, right_gain) = _newton_step(
            *left, bounds
        ), _newton_step(*(left[:, :, -1:] - left), bounds)
        gain = (left_gain + right_gain - left_gain[:, -1:]) * (
            self.directions[:, None] * (right_value - left_value) >= 0
        )
        best = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gain[best] >= MIN_GAIN
            else None
        )


def _newton_step(
    residual: np.ndarray, hessian: np.ndarray, bounds: tuple[float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
    value = np.clip(residual / (hessian + L2), *bounds)
    return value, value * (residual - value * (hessian + L2) / 2)
