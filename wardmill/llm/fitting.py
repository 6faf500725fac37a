"""Utilities for fitting small models on bounded samples."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame


def bounded_sample(df: DataFrame, sample_hash: Column, size: int) -> DataFrame:
    """Return up to ``size`` rows with the lowest 64-bit ``sample_hash``, so the sample is independent of partitioning.

    Rows with a hash well above the expected cutoff are filtered map-side. Otherwise every task would emit ``size`` rows.
    """
    fraction = (1.2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash)
        .limit(size)
    )


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    *,
    prior: np.ndarray,
    stiffness: float,
) -> np.ndarray:
    """Fit a weighted logistic regression with Newton's method, iterating until the loss converges.

    The weights are L2-regularized towards ``prior`` with strength ``stiffness``.
    """

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = sample_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + stiffness * np.sum((weights - prior) ** 2) / 2

    weights = prior.astype(float)
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + stiffness * (
            weights - prior
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + stiffness * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        previous_loss = compute_loss(weights)
        while compute_loss(weights - step) > previous_loss:
            step /= 2
        weights = weights - step
        if previous_loss - compute_loss(weights) <= 1e-10 * (1 + previous_loss):
            return weights
