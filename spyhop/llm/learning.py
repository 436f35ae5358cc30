"""Shared utilities for the text classifiers: bounded training-set sampling and calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.functions.chance import random_bits
from spyhop.llm.tasks import to_utf8_bytes

_NEWTON_STEPS = 50
_L2_PENALTY = 1e-6


def in_fold(key: str, n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the key as a string, modulo ``n_folds``, equals ``fold``."""
    return (F.crc32(F.col(key).cast("string")) % n_folds).eqNullSafe(fold)


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_examples: int,
    seed: int,
    key: str,
    text: str,
) -> DataFrame:
    """Sample up to ``max_examples`` untruncated, labelled documents as ``bytes`` and ``label``.

    Sampling uses a hash of the key, so it does not depend on row order or partitioning. Labels
    other than 0 and 1 and rows with a null key are ignored. Examples are deduplicated by key and by
    text, keeping the larger label. Materialize the result before reading it more than once.
    """
    valid_labels = (
        labels.select(
            F.col(key).alias("id"), F.col(label).try_cast("double").alias("label")
        )
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    texts = docs.select(F.col(key).alias("id"), to_utf8_bytes(text).alias("bytes"))
    sampled_labels = (
        valid_labels.join(texts.select("id"), "id", "left_semi")
        .orderBy(random_bits(seed, "examples", "id"), "id")
        .limit(max_examples)
    )
    return (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.max("bytes").alias("bytes"))
        .groupBy("bytes")
        .agg(F.max("label").alias("label"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit maximum-likelihood weights so that ``sigmoid(features @ weights)`` models P(label = 1).

    The labels are smoothed as in Platt, *Probabilistic Outputs* (1999), so the weights stay finite
    when the classes are linearly separable.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (np.logaddexp(0, logits) - targets * logits).sum()

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        hessian = (
            features.T * (probs * (1 - probs))
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, features.T @ (targets - probs))
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights
