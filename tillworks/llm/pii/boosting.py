"""Gradient-boosted trees for log loss, fitted on a bounded sample and compiled to SQL."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# A leaf value, or (feature, threshold, left subtree, right subtree). Values <= threshold go left.
Tree = float | Sequence

L2_PENALTY = 1.0
MIN_SPLIT_GAIN = 0.5


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    count: int,
    depth: int,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Fit `count` trees, each a damped Newton step on the residuals of the previous trees."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(count):
        probs = logistic(margins)
        trees.append(
            _grow_tree(
                features, labels - probs, probs * (1 - probs), depth, learning_rate
            )
        )
        margins += predict_tree(trees[-1], features)
    return trees


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map held-out margins to log odds."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = logistic(design @ coefs)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-3 * np.eye(2)
        coefs += np.linalg.solve(hessian, design.T @ (targets - probs))
    return tuple(coefs.tolist())


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Return the leaf value for each row."""
    if isinstance(tree, float):
        return np.full(len(features), tree)
    feature, threshold, *children = tree
    return np.where(
        features[:, feature] <= threshold,
        *(predict_tree(child, features) for child in children),
    )


def tree_to_sql(tree: Tree, features_column: str) -> str:
    """Return the SQL equivalent of `predict_tree` over the array named by `features_column`."""
    if isinstance(tree, float):
        return f"{tree!r}D"
    feature, threshold, *children = tree
    left, right = (tree_to_sql(child, features_column) for child in children)
    return f"IF({features_column}[{feature}] <= {threshold}, {left}, {right})"


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_score = residual_sum**2 / (hessian_sum + L2_PENALTY) + MIN_SPLIT_GAIN
    split = None
    for feature in range(features.shape[1] if depth and len(features) else 0):
        values, bins = np.unique(features[:, feature], return_inverse=True)
        left_residual, left_hessian = (
            np.bincount(bins, x).cumsum() for x in (residuals, hessians)
        )
        scores = left_residual**2 / (left_hessian + L2_PENALTY)
        scores += (residual_sum - left_residual) ** 2 / (
            hessian_sum - left_hessian + L2_PENALTY
        )
        if scores.max() > best_score:
            best_score = scores.max()
            split = (feature, int(values[scores.argmax()]))
    if split is None:
        return round(
            float(learning_rate * residual_sum / (hessian_sum + L2_PENALTY)), 4
        )
    is_left = features[:, split[0]] <= split[1]
    children = (
        _grow_tree(
            features[mask], residuals[mask], hessians[mask], depth - 1, learning_rate
        )
        for mask in (is_left, ~is_left)
    )
    return (*split, *children)
