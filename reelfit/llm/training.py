"""Shared training utilities for corpus classifiers: bounded sampling and logistic regression."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NEWTON_STEPS = 25


def sample_by_hash(
    df: DataFrame, sample_size: int, *key_cols: Column | str
) -> DataFrame:
    """Sample approximately ``sample_size`` rows, or all rows if there are fewer.

    The sample key, added as column ``ticket``, is a hash of ``key_cols``, so the sample is
    deterministic regardless of partitioning.
    """
    sample_key = F.shiftrightunsigned(F.xxhash64(*key_cols), 11) / float(1 << 53)
    fraction = sample_size / max(df.count(), 1)
    return df.withColumn("ticket", sample_key).where(F.col("ticket") < fraction)


def limit_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Limit a sample to at most ``max_rows`` rows, in deterministic order."""
    return df.orderBy("ticket", *df.drop("ticket").columns).limit(max_rows)


def to_feature_matrix(sample: pa.Table, n_features: int) -> np.ndarray:
    return (
        sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * logits))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression with Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    ridge = penalty * np.eye(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge
        step = np.linalg.solve(
            hessian, features.T @ (probs - targets) + ridge @ weights
        )
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights
