"""Shared classifier training utilities: fold assignment, sampling and logistic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, equal_null, lit, xxhash64

NEWTON_STEPS = 100


def in_fold(id_col: str, num_folds: int, fold: int) -> Column:
    """Return whether the ID string's CRC-32 modulo ``num_folds`` is ``fold``; false if null."""
    return equal_null(crc32(col(id_col).cast("string")) % num_folds, lit(fold))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents as ``doc_id``, boolean ``label`` and ``text``.

    Sampling is deterministic and depends only on the IDs. Null IDs and labels are ignored.
    Duplicate IDs resolve to the highest label and the first text in sort order.
    """
    labelled = labels.select(
        "doc_id", (col(label_col).cast("int") > 0).alias("label")
    ).dropna()
    sampled = labelled.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled = sampled.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(examples: np.ndarray, prior: np.ndarray, penalty: float) -> np.ndarray:
    """Fit L2-regularised logistic regression weights, treating every example as positive.

    Minimises the logistic loss plus ``penalty`` / 2 times the squared distance from ``prior``,
    using Newton's method with step halving. Returns the prior if ``examples`` is empty.
    """

    def loss(weights: np.ndarray) -> float:
        delta = weights - prior
        return (
            np.logaddexp(0, -(examples @ weights)).sum() + penalty * (delta @ delta) / 2
        )

    weights = prior.astype(float)
    for _ in range(NEWTON_STEPS):
        errors = sigmoid(-(examples @ weights))
        gradient = penalty * (weights - prior) - errors @ examples
        hessian = (examples.T * (errors * (1 - errors))) @ examples + penalty * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if np.abs(step).max(initial=0) < 1e-6:
            break
    return weights
