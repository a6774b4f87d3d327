"""Gradient-boosted binary classifier with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 128
_RIDGE = 1.0
_MIN_GAIN = 0.5
_MIN_LEAF_ROWS = 3
_ROW_SAMPLE_FRACTION = 0.7
_FEATURE_SAMPLE_FRACTION = 0.6


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with all nodes stored in one set of arrays.

    A row moves from node ``n`` to ``left[n]``, or to ``left[n] + 1`` if its ``feature[n]``
    exceeds ``threshold[n]``. A leaf points to itself and has an infinite threshold.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row, vectorized over rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    trees: int = 100,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit histogram-based gradient-boosted trees with logistic loss.

    ``directions`` sets each feature's monotonic constraint: 1 for non-decreasing, -1 for
    non-increasing and 0 for unconstrained. Rows and features are subsampled per tree with a fixed
    seed to avoid overfitting to noise in one feature. With no rows, every prediction is 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, np.array(directions), learning_rate)
    margins, roots = np.full(len(labels), bias), []
    rng = np.random.default_rng(0)
    for _ in range(trees):
        probs = sigmoid(margins)
        row_mask = rng.random(len(labels)) < _ROW_SAMPLE_FRACTION
        builder.hidden = rng.permutation(
            len(directions)
        ) >= _FEATURE_SAMPLE_FRACTION * len(directions)
        roots.append(len(builder.nodes))
        margins += builder.add_tree(
            row_mask * (labels - probs), row_mask * probs * (1 - probs), depth
        )
    return Forest(bias, depth, np.array(roots), *map(np.array, zip(*builder.nodes)))


class _TreeBuilder:
    """Appends trees to ``nodes``, a list of (feature, threshold, left, value).

    Features flagged in ``hidden`` are excluded from splits.
    """

    def __init__(
        self, features: np.ndarray, directions: np.ndarray, learning_rate: float
    ):
        self.nodes: list[tuple | None] = []
        self.hidden = np.zeros(len(directions), bool)
        self._features = features
        self._directions = directions
        self._learning_rate = learning_rate
        ranks = np.stack(
            [np.sort(column).searchsorted(column) for column in features.T], axis=1
        )
        self._bins = ranks * _BINS // max(len(features), 1)

    def add_tree(
        self, residuals: np.ndarray, weights: np.ndarray, depth: int
    ) -> np.ndarray:
        """Grow a tree and return the margin update for each row."""
        margin_updates = np.zeros(len(residuals))
        stack = [(len(self.nodes), np.arange(len(residuals)), (-np.inf, np.inf), depth)]
        self.nodes.append(None)
        while stack:
            node, rows, bounds, remaining_depth = stack.pop()
            split = remaining_depth and self._best_split(
                rows, residuals[rows], weights[rows], bounds
            )
            if not split:
                value, _ = _leaf_value_and_gain(
                    residuals[rows].sum(), weights[rows].sum(), bounds
                )
                margin_updates[rows] = self._learning_rate * value
                self.nodes[node] = (0, np.inf, node, self._learning_rate * value)
                continue
            feature, threshold, midpoint = split
            goes_left = self._features[rows, feature] <= threshold
            self.nodes[node] = (feature, threshold, len(self.nodes), 0.0)
            # For a constrained split, bound the two subtrees' leaf values on opposite sides of the
            # midpoint. This keeps the whole tree monotonic regardless of deeper splits.
            direction = self._directions[feature]
            split_bounds = [(bounds[0], midpoint), (midpoint, bounds[1])]
            bounds_by_child = (
                split_bounds[::direction] if direction else [bounds, bounds]
            )
            for child_rows, child_bounds in zip(
                (rows[goes_left], rows[~goes_left]), bounds_by_child
            ):
                stack.append(
                    (len(self.nodes), child_rows, child_bounds, remaining_depth - 1)
                )
                self.nodes.append(None)
        return margin_updates

    def _best_split(
        self,
        rows: np.ndarray,
        residuals: np.ndarray,
        weights: np.ndarray,
        bounds: tuple,
    ) -> tuple[int, float, float] | None:
        """Return the best (feature, threshold, mean child value), or None if the gain is too low.

        Ties go to the split with the widest normalized gap, which is least likely to be spurious.
        """
        n_features = self._bins.shape[1]
        flat_bins = (self._bins[rows] + _BINS * np.arange(n_features)).ravel()
        histograms = [
            np.bincount(
                flat_bins, np.repeat(stat, n_features), n_features * _BINS
            ).reshape(n_features, _BINS)
            for stat in (residuals, weights, np.ones(len(rows)))
        ]
        left = np.cumsum(histograms, axis=2)
        right = left[:, :, -1:] - left
        left_value, left_gain = _leaf_value_and_gain(left[0], left[1], bounds)
        right_value, right_gain = _leaf_value_and_gain(right[0], right[1], bounds)
        gains = (
            left_gain
            + right_gain
            - _leaf_value_and_gain(residuals.sum(), weights.sum(), bounds)[1]
        )
        gains[np.minimum(left[2], right[2]) < _MIN_LEAF_ROWS] = 0
        gains[self._directions[:, None] * (right_value - left_value) < 0] = 0
        gains[self.hidden] = 0
        if gains.max() < _MIN_GAIN:
            return None

        def evaluate_split(feature: int) -> tuple[float, int, float, float]:
            best = feature, gains[feature].argmax()
            values = self._features[rows, feature]
            goes_left = self._bins[rows, feature] <= best[1]
            left_max = values[goes_left].max()
            right_min = values[~goes_left].min()
            midpoint = (left_value[best] + right_value[best]) / 2
            return (
                (right_min - left_max) / values.std(),
                feature,
                (left_max + right_min) / 2,
                midpoint,
            )

        return max(
            map(
                evaluate_split,
                np.flatnonzero(np.isclose(gains.max(axis=1), gains.max())),
            )
        )[1:]


def _leaf_value_and_gain(
    residual: np.ndarray, weight: np.ndarray, bounds: tuple
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Newton step clipped to ``bounds`` and the resulting loss reduction."""
    value = np.clip(residual / (weight + _RIDGE), *bounds)
    return value, value * residual - (weight + _RIDGE) * value**2 / 2
