"""Gradient-boosted trees that are fitted on a small sample and evaluated as a SQL expression.

An expression can score array elements in place, whereas a row-based model would require exploding the array and
aggregating it again.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, size

from jobloom.llm.expressions import nested_literal
from jobloom.llm.fitting import sigmoid

MIN_GAIN = 0.5
_NO_SPLIT = 0, 2**31 - 1


class Tree(NamedTuple):
    """A complete binary tree stored in level order.

    At node n, a row goes to child 2n + 1 if its feature value is at most the threshold in `limits`, and to 2n + 2
    otherwise. The nodes after the last split are the leaves, which hold log odds.
    """

    features: list[int]
    limits: list[int]
    leaves: list[float]


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Fit trees by Newton boosting of the logistic loss, trying up to 16 thresholds per integer feature."""
    splits = [
        (feature, int(threshold))
        for feature, values in enumerate(features.T)
        for threshold in np.unique(
            np.quantile(values, np.linspace(0, 1, 16, endpoint=False), method="lower")
        )
    ]
    left_masks = np.column_stack(
        [features[:, feature] <= threshold for feature, threshold in splits]
    )

    def find_best_split(rows: np.ndarray, grad_hess: np.ndarray) -> tuple[int, int]:
        parent_sums = grad_hess[:, rows].sum(axis=1, keepdims=True)
        left_sums = grad_hess[:, rows] @ left_masks[rows]
        left_score, right_score, parent_score = (
            grad**2 / (hess + 1)
            for grad, hess in (left_sums, parent_sums - left_sums, parent_sums)
        )
        gains = left_score + right_score - parent_score
        return splits[gains.argmax()] if gains.max() > MIN_GAIN else _NO_SPLIT

    def build_tree(grad_hess: np.ndarray) -> Tree:
        tree, node_rows = Tree([], [], []), [np.arange(len(labels))]
        for node in range(2**depth - 1):
            feature, threshold = find_best_split(node_rows[node], grad_hess)
            is_left = features[node_rows[node], feature] <= threshold
            node_rows += [node_rows[node][is_left], node_rows[node][~is_left]]
            tree.features.append(feature)
            tree.limits.append(threshold)
        for grad, hess in (
            grad_hess[:, rows].sum(axis=1) for rows in node_rows[2**depth - 1 :]
        ):
            tree.leaves.append(round(float(-learning_rate * grad / (hess + 1)), 4))
        return tree

    ensemble, logits = [], np.zeros(len(labels))
    for _ in range(trees):
        probabilities = sigmoid(logits)
        ensemble.append(
            build_tree(
                np.array([probabilities - labels, probabilities * (1 - probabilities)])
            )
        )
        logits += predict_log_odds(ensemble[-1:], features)
    return ensemble


def predict_log_odds(ensemble: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the log odds for each row of features, summed over all trees."""
    logits = np.zeros(len(features))
    rows = np.arange(len(features))
    for tree in ensemble:
        node = np.zeros(len(features), int)
        for _ in range(len(tree.limits).bit_length()):
            node = (
                2 * node
                + 1
                + (
                    features[rows, np.take(tree.features, node)]
                    > np.take(tree.limits, node)
                )
            )
        logits += np.take(tree.leaves, node - len(tree.limits))
    return logits


def log_odds_column(ensemble: list[Tree], features: Column) -> Column:
    """Build the SQL equivalent of `predict_log_odds` for an integer array.

    `features` is evaluated many times, so it should be a column reference or a lambda variable.
    """
    levels = nested_literal(
        [0] * max((len(tree.limits).bit_length() for tree in ensemble), default=0),
        "array<int>",
    )

    def get_leaf_value(tree: Column) -> Column:
        def get_child_node(node: Column, _: Column) -> Column:
            return (
                2 * node
                + 1
                + (features[tree["features"][node]] > tree["limits"][node]).cast("int")
            )

        return tree["leaves"][
            aggregate(levels, lit(0), get_child_node) - size(tree["limits"])
        ]

    tree_schema = "features array<int>, limits array<int>, leaves array<double>"
    trees = nested_literal(
        [tree._asdict() for tree in ensemble], f"array<struct<{tree_schema}>>"
    )
    return aggregate(trees, lit(0.0), lambda acc, tree: acc + get_leaf_value(tree))
