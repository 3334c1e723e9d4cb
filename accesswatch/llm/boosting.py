"""Gradient-boosted trees, trained on a bounded in-memory dataset and scored with a native column expression."""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, lit

_LEAF_PENALTY = 1.0
_NEWTON_STEPS = 50
_TREES_SCHEMA = (
    "array<struct<feature: array<int>, bound: array<int>, leaf: array<double>>>"
)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order: from node i, a row whose feature exceeds the threshold goes to 2i + 2."""

    trees: list[dict[str, list]]
    depth: int

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of integer features."""
        row_indices = np.arange(len(features))
        total = np.zeros(len(features))
        for tree in self.trees:
            split_features = np.array(tree["feature"])
            thresholds = np.array(tree["bound"])
            nodes = np.zeros_like(row_indices)
            for _ in range(self.depth):
                nodes = (
                    2 * nodes
                    + 1
                    + (features[row_indices, split_features[nodes]] > thresholds[nodes])
                )
            total += np.take(tree["leaf"], nodes - len(thresholds))
        return total

    def margin(self, features: Column) -> Column:
        """Predict the log-odds for an array column. The trees are one literal, so adding trees doesn't grow the plan."""

        def score_tree(tree: Column) -> Column:
            def select_child(node: Column, _level: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (features[tree["feature"][node]] > tree["bound"][node]).cast(
                        "int"
                    )
                )

            return tree["leaf"][
                aggregate(lit(list(range(self.depth))), lit(0), select_child)
                - (2**self.depth - 1)
            ]

        trees = from_json(lit(json.dumps(self.trees)), _TREES_SCHEMA)
        return aggregate(trees, lit(0.0), lambda acc, tree: acc + score_tree(tree))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    count: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit by Newton boosting on logistic loss (Chen and Guestrin, 2016). Features are small non-negative integers."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(count):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                features, labels - probs, probs * (1 - probs), depth, learning_rate
            )
        )
        margins += BoostedTrees(trees[-1:], depth).margins(features)
    return BoostedTrees(trees, depth)


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> dict:
    """Grow a tree level-wise, splitting all nodes of a level at once using (node, feature, value) histograms."""
    (num_rows, num_features), num_bins = (
        features.shape,
        int(features.max(initial=0)) + 1,
    )
    tree: dict[str, list] = {"feature": [], "bound": []}
    nodes, feature_bins = (
        np.zeros(num_rows, np.int64),
        np.arange(num_features) * num_bins + features,
    )
    for level in range(depth):
        hist_indices, hist_size = (
            nodes[:, None] * num_features * num_bins + feature_bins
        ).ravel(), 2**level * num_features * num_bins
        residual_sum, hessian_sum = (
            np.bincount(hist_indices, np.repeat(weights, num_features), hist_size)
            .reshape(-1, num_features, num_bins)
            .cumsum(axis=2)
            for weights in (residuals, hessians)
        )
        gain = residual_sum**2 / (hessian_sum + _LEAF_PENALTY) + (
            residual_sum[..., -1:] - residual_sum
        ) ** 2 / (hessian_sum[..., -1:] - hessian_sum + _LEAF_PENALTY)
        split_features, thresholds = np.divmod(
            gain.reshape(2**level, -1).argmax(axis=1), num_bins
        )
        tree["feature"] += split_features.tolist()
        tree["bound"] += thresholds.tolist()
        nodes = 2 * nodes + (
            features[np.arange(num_rows), split_features[nodes]] > thresholds[nodes]
        )
    residual_sum, hessian_sum = (
        np.bincount(nodes, weights, 2**depth) for weights in (residuals, hessians)
    )
    return tree | {
        "leaf": (learning_rate * residual_sum / (hessian_sum + _LEAF_PENALTY)).tolist()
    }


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds (Platt, 1999)."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(inputs @ coefficients)
        hessian = inputs.T @ (inputs * (probs * (1 - probs))[:, None]) + np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])
