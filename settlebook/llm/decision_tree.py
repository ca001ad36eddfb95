"""A small decision tree classifier, trained in memory and evaluated as a Spark expression."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    """An internal node that routes rows with `feature` <= `threshold` to `low` and all other rows to `high`."""

    feature: str
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
) -> Tree:
    """Fit a tree up to `max_depth` by minimizing Gini impurity. Ties pick the first feature, or False in a leaf."""
    majority_class = bool(2 * labels.sum() > len(labels))
    if max_depth == 0 or (labels == majority_class).all():
        return majority_class
    splits = [
        (*split, name)
        for name, values in features.items()
        if (split := _find_best_split(values, labels, min_leaf))
    ]
    if not splits:
        return majority_class

    _, threshold, feature = min(splits, key=lambda split: split[0])
    is_low = features[feature] <= threshold
    low, high = (
        fit_tree(
            {name: values[mask] for name, values in features.items()},
            labels[mask],
            max_depth - 1,
            min_leaf,
        )
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(feature, threshold, low, high)


def predict(tree: Tree, features: Column) -> Column:
    """Return the tree's prediction for a struct column with one field per feature."""
    if isinstance(tree, bool):
        return lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return when(is_low, predict(tree.low, features)).otherwise(
        predict(tree.high, features)
    )


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float] | None:
    """Return the impurity and threshold of the best split with at least `min_leaf` rows per side, or None."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    low_counts = np.cumsum(np.bincount(inverse))[:-1]
    low_positives = np.cumsum(np.bincount(inverse, weights=labels))[:-1]
    child_stats = (
        (low_counts, low_positives),
        (len(labels) - low_counts, labels.sum() - low_positives),
    )
    impurity = sum(
        positives * (count - positives) / count for count, positives in child_stats
    )
    valid_indices = np.flatnonzero(
        (low_counts >= min_leaf) & (len(labels) - low_counts >= min_leaf)
    )
    if not len(valid_indices):
        return None
    best_index = valid_indices[impurity[valid_indices].argmin()]
    return (
        float(impurity[best_index]),
        float(unique_values[best_index] + unique_values[best_index + 1]) / 2,
    )
