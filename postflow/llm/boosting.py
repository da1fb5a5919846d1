"""Gradient-boosted trees for binary classification, with monotonic constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 2
_MIN_GAIN = 1.0


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat node arrays.

    A row moves from a node to ``child`` (left), or to ``child + 1`` (right) if its ``feature``
    exceeds ``threshold``. Leaves point to themselves and have an infinite threshold, so traversal
    can be vectorized over all rows and trees for exactly ``depth`` steps.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def of_nodes(
        cls, roots: Sequence[int], nodes: Sequence[tuple], depth: int
    ) -> Forest:
        """Build a forest from ``(feature, threshold, child, value)`` node tuples."""
        return cls(np.array(roots), *map(np.array, zip(*nodes)), depth)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log-odds: the sum of its leaf values across all trees."""
        node = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[node], axis=1)
            node = self.child[node] + (values > self.threshold[node])
        return self.value[node].sum(axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return each row's predicted probability of the positive class."""
        return _sigmoid(self.log_odds(features))


@dataclass(frozen=True)
class _TreeBuilder:
    """Builds one tree using Newton steps on the logistic loss and appends it to ``nodes``.

    A split on a constrained feature must produce child values that satisfy the monotonic
    constraint. Their midpoint then bounds both subtrees, which keeps the whole tree monotonic.
    """

    columns: np.ndarray
    directions: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray
    learning_rate: float
    nodes: list

    @staticmethod
    def _step(gradient: np.ndarray, hessian: np.ndarray, bounds: tuple) -> tuple:
        """Return the optimal bounded leaf value and loss reduction for gradient and Hessian sums."""
        value = np.clip(-gradient / (hessian + _L2_PENALTY), *bounds)
        return value, -value * (gradient + (hessian + _L2_PENALTY) * value / 2)

    def _best_split(self, sorted_indices: np.ndarray, bounds: tuple) -> tuple:
        """Return the best split's gain, feature, threshold and the midpoint of its child values."""
        values = np.take_along_axis(self.columns, sorted_indices, axis=1)
        gradient = self.gradient[sorted_indices].cumsum(axis=1)
        hessian = self.hessian[sorted_indices].cumsum(axis=1)
        left, left_gain = self._step(gradient, hessian, bounds)
        right_sums = gradient[:, -1:] - gradient, hessian[:, -1:] - hessian
        right, right_gain = self._step(*right_sums, bounds)
        is_valid = (values < np.roll(values, -1, axis=1)) & (
            self.directions[:, None] * (right - left) >= 0
        )
        is_valid[:, : _MIN_LEAF_ROWS - 1] = is_valid[:, -_MIN_LEAF_ROWS:] = False
        gains = np.where(is_valid, left_gain + right_gain, -np.inf)
        feature, split_index = best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            gains[best],
            feature,
            values[feature, split_index : split_index + 2].mean(),
            (left + right)[best] / 2,
        )

    def grow(
        self, node: int, sorted_indices: np.ndarray, depth: int, bounds: tuple
    ) -> None:
        """Build the subtree at ``node``. ``sorted_indices`` lists its rows sorted per feature."""
        row_indices = sorted_indices[0]
        value, leaf_gain = self._step(
            self.gradient[row_indices].sum(), self.hessian[row_indices].sum(), bounds
        )
        self.nodes[node] = (0, np.inf, node, self.learning_rate * value)
        if depth == 0 or len(row_indices) < 2 * _MIN_LEAF_ROWS:
            return
        split_gain, feature, threshold, midpoint = self._best_split(
            sorted_indices, bounds
        )
        if split_gain - leaf_gain < _MIN_GAIN:
            return

        child = len(self.nodes)
        self.nodes[node] = (feature, threshold, child, 0.0)
        self.nodes.extend([None, None])
        lower_range = (bounds[0], midpoint)
        upper_range = (midpoint, bounds[1])
        bounds_by_direction = {
            1: (lower_range, upper_range),
            0: (bounds, bounds),
            -1: (upper_range, lower_range),
        }
        right_mask = self.columns[feature][sorted_indices] > threshold
        for side, child_bounds in enumerate(
            bounds_by_direction[self.directions[feature]]
        ):
            child_indices = sorted_indices[right_mask == side].reshape(
                len(sorted_indices), -1
            )
            self.grow(child + side, child_indices, depth - 1, child_bounds)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    n_trees: int = 40,
    depth: int = 3,
    learning_rate: float = 0.3,
) -> Forest:
    """Fit boosted trees to 0/1 labels. With no training rows, every prediction is 0.5.

    ``directions`` sets each feature's monotonic constraint: 1 non-decreasing, -1 non-increasing.
    """
    prior = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    roots, nodes = [0], [(0, np.inf, 0, prior)]
    columns = np.ascontiguousarray(features.T)
    sorted_indices = np.argsort(columns, axis=1, kind="stable")
    log_odds = np.full(len(labels), prior)
    for _ in range(n_trees):
        roots.append(len(nodes))
        nodes.append(None)
        p = _sigmoid(log_odds)
        builder = _TreeBuilder(
            columns, np.array(directions), p - labels, p * (1 - p), learning_rate, nodes
        )
        builder.grow(roots[-1], sorted_indices, depth, (-np.inf, np.inf))
        log_odds += Forest.of_nodes(roots[-1:], nodes, depth).log_odds(features)
    return Forest.of_nodes(roots, nodes, depth)
