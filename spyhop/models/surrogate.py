"""Weighted ridge regression surrogates for LIME explanations. Depends only on NumPy."""

from __future__ import annotations

import numpy as np

RIDGE_PENALTY = 1.0
KERNEL_WIDTH = 0.75

_VARIANCE_EPSILON = 1e-9


def fit_surrogates(
    user_bins: np.ndarray,
    user_classes: np.ndarray,
    neighbour_bins: np.ndarray,
    neighbour_outputs: np.ndarray,
    reasons: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fit a surrogate per user and return its selected feature indices and weights (by descending
    absolute weight), intercept and weighted R squared.

    ``user_bins`` has a row per user. ``neighbour_bins`` has a row per feature and
    ``neighbour_outputs`` one per class, both with a column per neighbour. Users with the same
    class and bins share one fit.
    """
    unique_rows, inverse = np.unique(
        np.column_stack([user_classes, user_bins]), axis=0, return_inverse=True
    )
    weighted_stats = [
        _compute_weighted_moments(
            neighbour_bins == row[1:, None], neighbour_outputs[row[0]]
        )
        for row in unique_rows
    ]
    means, moments = map(np.stack, zip(*weighted_stats))
    selected = _forward_select(moments, reasons)

    row_indices = np.arange(len(unique_rows))[:, None, None]
    gram = moments[row_indices, selected[:, :, None], selected[:, None, :]]
    cross_products = moments[row_indices, selected[:, :, None], -1]
    coefficients = np.linalg.solve(
        gram + RIDGE_PENALTY * np.eye(reasons), cross_products
    )
    weights = coefficients[:, :, 0]

    intercepts = means[:, -1] - (weights * np.take_along_axis(means, selected, 1)).sum(
        axis=1
    )
    ss_explained = (coefficients * (2 * cross_products - gram @ coefficients)).sum(
        axis=(1, 2)
    )
    ss_total = moments[:, -1, -1]
    r2 = np.divide(
        ss_explained,
        ss_total,
        out=np.ones_like(ss_total),
        where=ss_total > _VARIANCE_EPSILON,
    )

    order = np.argsort(-np.abs(weights), axis=1, kind="stable")
    ranked = np.take_along_axis(selected, order, 1), np.take_along_axis(
        weights, order, 1
    )
    return tuple(result[inverse.ravel()] for result in (*ranked, intercepts, r2))


def _compute_weighted_moments(
    same_bin: np.ndarray, outputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute weighted means and centred cross-products of the indicators and the forest output."""
    num_features = len(same_bin)
    hamming_distances = num_features - same_bin.sum(axis=0)
    kernel_weights = np.exp(-hamming_distances / (2 * KERNEL_WIDTH**2 * num_features))
    variables = np.vstack([same_bin, outputs])
    means = variables @ kernel_weights / kernel_weights.sum()
    variables -= means[:, None]
    variables *= np.sqrt(kernel_weights)
    return means, variables @ variables.T


def _forward_select(moments: np.ndarray, count: int) -> np.ndarray:
    """Greedily select ``count`` features by residual variance explained, vectorized over users."""
    residual_moments = moments.copy()
    user_indices = np.arange(len(residual_moments))
    selected = np.empty((len(residual_moments), 0), dtype=np.int64)
    for _ in range(count):
        variances = np.diagonal(residual_moments, axis1=1, axis2=2)[:, :-1]
        variances = np.where(variances > _VARIANCE_EPSILON, variances, np.inf)
        gains = residual_moments[:, :-1, -1] ** 2 / variances
        np.put_along_axis(gains, selected, -1.0, axis=1)
        best = gains.argmax(axis=1)
        pivot_rows = residual_moments[user_indices, best]
        residual_moments -= (
            pivot_rows[:, :, None]
            * pivot_rows[:, None, :]
            / variances[user_indices, best, None, None]
        )
        selected = np.column_stack([selected, best])
    return selected
