"""Log-odds, and logistic regression on a bounded sample."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, log, log1p

_MAX_STEPS, _SETTLED = 100, 1e-9


def logit(p):
    """The log-odds of probabilities."""
    return np.log(p) - np.log1p(-p)


def sigmoid(odds):
    """The probabilities of log-odds."""
    return (1 + np.tanh(odds / 2)) / 2


def log_odds(p: Column) -> Column:
    """:func:`logit` for a column."""
    return log(p) - log1p(-p)


def probability(odds: Column) -> Column:
    """:func:`sigmoid` for a column."""
    return 1 / (1 + exp(-odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
) -> tuple[np.ndarray, float]:
    """Weights and intercept by Newton's method. The ridge penalty keeps them finite for any rows, even none."""
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        p = sigmoid(design @ weights)
        curvature = (design.T * (p * (1 - p))) @ design + penalty * np.eye(len(weights))
        step = np.linalg.solve(curvature, design.T @ (labels - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < _SETTLED:
            break
    return weights[:-1], float(weights[-1])
