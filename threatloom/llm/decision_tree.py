"""A binary decision tree (CART with Gini impurity) evaluated as a column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    feature: str
    threshold: float
    at_most: "Tree"
    above: "Tree"


Tree = Split | bool


def fit_tree(
    samples: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    max_depth: int,
    min_samples_leaf: int,
) -> Tree:
    """Fit a tree to boolean `labels`. Split ties favor the earlier feature; class ties favor True."""
    majority_label = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_label
    splits = [
        _find_best_split(column, labels, min_samples_leaf) for column in samples.T
    ]
    best_idx = min(range(len(splits)), key=lambda i: splits[i][0])
    impurity, threshold = splits[best_idx]
    if impurity == np.inf:
        return majority_label
    left_mask = samples[:, best_idx] <= threshold
    left_tree = fit_tree(
        samples[left_mask],
        labels[left_mask],
        feature_names,
        max_depth - 1,
        min_samples_leaf,
    )
    right_tree = fit_tree(
        samples[~left_mask],
        labels[~left_mask],
        feature_names,
        max_depth - 1,
        min_samples_leaf,
    )
    return (
        right_tree
        if left_tree == right_tree
        else Split(feature_names[best_idx], threshold, left_tree, right_tree)
    )


def tree_to_column(tree: Tree, features: Mapping[str, Column]) -> Column:
    if not isinstance(tree, Split):
        return lit(tree)
    is_left = features[tree.feature] <= tree.threshold
    return when(is_left, tree_to_column(tree.at_most, features)).otherwise(
        tree_to_column(tree.above, features)
    )


def _find_best_split(
    feature_values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float]:
    order = np.argsort(feature_values, kind="stable")
    sorted_values = feature_values[order]
    n_left = np.arange(1, len(order))
    n_left_true = np.cumsum(labels[order])[:-1]
    n_right = len(order) - n_left
    n_right_true = labels.sum() - n_left_true
    impurity = (
        n_left_true * (n_left - n_left_true) / n_left
        + n_right_true * (n_right - n_right_true) / n_right
    )
    impurity[
        (sorted_values[1:] == sorted_values[:-1])
        | (np.minimum(n_left, n_right) < min_samples_leaf)
    ] = np.inf
    split_idx = impurity.argmin()
    return (
        impurity[split_idx],
        float(sorted_values[split_idx] + sorted_values[split_idx + 1]) / 2,
    )
