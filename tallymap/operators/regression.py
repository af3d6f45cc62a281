"""Cross-validated linear regression, with the models of all folds fitted in one pass."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, try_divide, xxhash64

NUM_FOLDS = 16


def predict_out_of_fold(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    group_col: str,
    weight: Column | None = None,
    num_folds: int = NUM_FOLDS,
) -> Column:
    """Return out-of-fold least-squares predictions of ``label``, holding out each row's entire group.

    Folds are assigned by hashing ``group_col``. Least squares needs only sums of products, so one aggregation
    yields a small moment matrix per fold, and each fold's model is fitted from the sum of the other matrices.
    """
    terms = [term.cast("double") for term in (*features, label)]
    fold = pmod(xxhash64(group_col), lit(num_folds)).cast("int")
    training_df = df.select(
        fold.alias("fold"),
        (lit(1.0) if weight is None else weight).alias("weight"),
        *[term.alias(f"term{index}") for index, term in enumerate(terms)],
    )
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    fold_sums = training_df.groupBy("fold").agg(
        *[expr(f"sum(weight * term{i} * term{j})") for i, j in pairs]
    )

    moments = np.zeros((num_folds, len(terms), len(terms)))
    row_indices, col_indices = zip(*pairs)
    for fold_id, *products in fold_sums.collect():
        moments[fold_id, row_indices, col_indices] = moments[
            fold_id, col_indices, row_indices
        ] = products
    models = np.array(
        [
            _solve_least_squares(np.delete(moments, fold_id, axis=0).sum(axis=0))
            for fold_id in range(num_folds)
        ]
    )
    return sum(
        lit(coefficients)[fold] * term for coefficients, term in zip(models.T, terms)
    )


def _solve_least_squares(moments: np.ndarray) -> np.ndarray:
    """Solve the normal equations with the last term as the label. Handles all-zero and collinear features."""
    xtx, xty = moments[:-1, :-1], moments[:-1, -1]
    scale = np.sqrt(np.where(xtx.diagonal() > 0, xtx.diagonal(), 1))
    return (
        np.linalg.lstsq(xtx / np.outer(scale, scale), xty / scale, rcond=1e-10)[0]
        / scale
    )


def evaluate_predictions(
    df: DataFrame, label_col: str, prediction_col: str, baseline: Column
) -> DataFrame:
    """Return one row with the total absolute errors of the model and ``baseline``, and the relative improvement."""
    errors = df.select(
        F.abs(col(prediction_col) - col(label_col)).alias("model"),
        F.abs(baseline - col(label_col)).alias("baseline"),
    )
    return errors.agg(
        count("*").alias("rows"),
        F.sum("model").alias("held_out_error"),
        F.sum("baseline").alias("baseline_error"),
    ).withColumn("improvement", 1 - try_divide("held_out_error", "baseline_error"))
