"""Shared helpers for trained operators: bounded label sampling and calibration from small count tables."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from deskmart.functions.columns import column
from deskmart.llm.blocks import to_utf8_bytes


def binary_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return one ``(id, label)`` row for each id labelled 0 or 1. Conflicting labels resolve to 1."""
    df = labels.select(
        column(id_col).alias("id"), column(label_col).try_cast("int").alias("label")
    )
    return (
        df.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )


def sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Deterministically sample at most ``limit`` rows by content hash."""
    row_hash = xxhash64(*df.columns)
    # Pre-filter to keep the final sort small, regardless of the number of input partitions.
    prefiltered = df.filter(pmod(row_hash, lit(max(df.count(), 1))) < 2 * limit)
    return prefiltered.orderBy(row_hash).limit(limit)


def join_texts_with_labels(
    docs: DataFrame, label_sample: DataFrame, id_col: str, text_col: str, how: str
) -> DataFrame:
    """Return ``(text, label)`` for labels from ``sample_by_hash``, which are broadcast to avoid shuffling texts."""
    texts = docs.select(
        column(id_col).alias("id"), to_utf8_bytes(text_col).alias("text")
    )
    return texts.join(broadcast(label_sample), "id", how).select("text", "label")


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a lightly L2-regularized logistic regression to per-row label counts and return its weights and loss."""
    l2_penalty = 0.1

    def compute_loss(weights: np.ndarray) -> float:
        margins = features @ weights
        log_loss = positives @ np.logaddexp(0, -margins) + negatives @ np.logaddexp(
            0, margins
        )
        return float(log_loss + l2_penalty * weights @ weights / 2)

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = sigmoid(features @ weights)
        gradient = (
            features.T @ (negatives * probs - positives * (1 - probs))
            + l2_penalty * weights
        )
        hessian = (
            features.T * (positives + negatives) * probs * (1 - probs)
        ) @ features
        newton_step = np.linalg.solve(
            hessian + l2_penalty * np.eye(len(weights)), gradient
        )
        weights = min(
            (weights - newton_step / 2**halvings for halvings in range(10)),
            key=compute_loss,
        )
    return weights, compute_loss(weights)


def find_min_cost_threshold(
    scores: np.ndarray, fn_costs: np.ndarray, fp_costs: np.ndarray
) -> float:
    """Find the threshold that minimizes the cost of false negatives below it plus false positives at or above it.

    The result is the midpoint of two adjacent scores, or plus or minus infinity. Ties go to the lowest threshold.
    """
    unique_scores, inverse_indices = np.unique(scores, return_inverse=True)
    costs = np.cumsum(
        np.bincount(inverse_indices, fn_costs - fp_costs, len(unique_scores))
    )
    n_below = int(np.argmin(np.append(0, costs)))
    return (
        float(np.append(unique_scores, np.inf)[n_below - 1 : n_below + 1].mean())
        if n_below
        else -np.inf
    )
