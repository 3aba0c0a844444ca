"""Gradient-boosted trees (Friedman, 2001) on small integer features, compiled to a single Spark SQL expression.

Spark first aggregates the examples by feature values, so the trees are fitted on a small table of counts. Unlike
an MLlib model, the SQL expression can score array elements without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from deskmart.llm.learning import sigmoid

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Split:
    """Internal tree node. Rows with a feature value <= ``cut`` go to ``low``. Leaves are log-odds contributions."""

    feature: int
    cut: int
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def fit_trees(
    features: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
    n_trees: int = 30,
    depth: int = 4,
    learning_rate: float = 0.4,
) -> list[Tree]:
    """Fit trees that sum to the positive-class log-odds, given non-negative features and per-row label counts."""
    trees, margins = [], np.zeros(len(features))
    for _ in range(n_trees):
        probabilities = sigmoid(margins)
        residuals = positives * (1 - probabilities) - negatives * probabilities
        hessians = (positives + negatives) * probabilities * (1 - probabilities)
        trees.append(_grow_tree(features, learning_rate * residuals, hessians, depth))
        margins += predict(trees[-1:], features)
    return trees


def predict(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Predict the log-odds for each row."""

    def evaluate_tree(tree: Tree) -> np.ndarray | float:
        if isinstance(tree, Split):
            return np.where(
                features[:, tree.feature] <= tree.cut,
                evaluate_tree(tree.low),
                evaluate_tree(tree.high),
            )
        return tree

    return sum(map(evaluate_tree, trees), np.zeros(len(features)))


def to_sql(trees: Sequence[Tree], features: str) -> str:
    """Generate the SQL equivalent of ``predict`` over the array expression ``features``."""

    def tree_to_sql(tree: Tree) -> str:
        if isinstance(tree, Split):
            return f"if({features}[{tree.feature}] <= {tree.cut}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"
        return f"{tree!r}D"

    return " + ".join(map(tree_to_sql, trees))


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    """Grow a tree for one Newton boosting step, choosing splits from feature histograms."""
    residual_sum = residuals.sum()
    hess_sum = hessians.sum()
    best_split = None
    best_gain = residual_sum**2 / (hess_sum + _L2_PENALTY) + 1e-3
    for feature, values in enumerate(features.T if depth and len(features) else []):
        left_sums = np.cumsum(np.bincount(values, residuals))
        left_hess = np.cumsum(np.bincount(values, hessians))
        gains = left_sums**2 / (left_hess + _L2_PENALTY) + (
            residual_sum - left_sums
        ) ** 2 / (hess_sum - left_hess + _L2_PENALTY)
        if gains.max() > best_gain:
            best_split = (feature, int(gains.argmax()))
            best_gain = gains.max()
    if best_split is None:
        return float(residual_sum / (hess_sum + _L2_PENALTY))
    is_left = features[:, best_split[0]] <= best_split[1]
    left, right = (
        _grow_tree(features[mask], residuals[mask], hessians[mask], depth - 1)
        for mask in (is_left, ~is_left)
    )
    return Split(*best_split, left, right)
