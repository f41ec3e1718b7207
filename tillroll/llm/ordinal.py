"""Cumulative-link regression (McCullagh, 1980): P(grade >= k) = sigmoid(score - threshold[k])."""

from __future__ import annotations

import numpy as np

_MIN_THRESHOLD_GAP = 1e-3
_BATCH_SIZE = 1 << 16


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _sums(
    row_indices: np.ndarray,
    column_indices: np.ndarray,
    vector: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a sparse binary matrix by a vector, in batches to avoid copying the matrix."""
    batches = (
        slice(start, start + _BATCH_SIZE)
        for start in range(0, len(row_indices), _BATCH_SIZE)
    )
    return sum(
        (
            np.bincount(row_indices[b], vector.take(column_indices[b]), num_rows)
            for b in batches
        ),
        np.zeros(num_rows),
    )


def fit_cumulative_link(
    rows: np.ndarray,
    columns: np.ndarray,
    levels: np.ndarray,
    num_features: int,
    l1_penalty: float,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ordered thresholds for a sparse binary matrix with ones at ``rows`` and ``columns``.

    ``levels`` holds each row's grade, numbered consecutively from 0. Minimises the negative log-likelihood
    plus ``l1_penalty`` times the L1 norm of the weights, using proximal Adam with a decaying learning rate.
    """
    level_counts = np.bincount(levels)
    cdf = np.cumsum(level_counts)[:-1] / len(levels)
    # Parameter layout: the weights, the lowest threshold, then the gaps between thresholds, which stay positive.
    parameters = np.concatenate(
        [np.zeros(num_features), np.diff(np.log(cdf / (1 - cdf)), prepend=0)]
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, iterations + 1):
        scores = _sums(rows, columns, parameters, len(levels))
        thresholds = np.concatenate(
            [[-np.inf], np.cumsum(parameters[num_features:]), [np.inf]]
        )
        lower = thresholds[levels]
        upper = thresholds[levels + 1]
        # The likelihood is sigmoid(upper - score) * sigmoid(score - lower) * (1 - exp(lower - upper)).
        prob_below = sigmoid(lower - scores)
        prob_above = sigmoid(scores - upper)
        gap_term = 1 / np.expm1(upper - lower)
        threshold_gradient = np.bincount(
            levels, prob_below + gap_term, len(level_counts)
        )[1:]
        threshold_gradient -= np.bincount(
            levels, prob_above + gap_term, len(level_counts)
        )[:-1]
        weight_gradient = _sums(columns, rows, prob_above - prob_below, num_features)
        gradient = np.concatenate(
            [weight_gradient, np.cumsum(threshold_gradient[::-1])[::-1]]
        )

        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        step_size = (
            0.3
            * (1 - step / (iterations + 1))
            / (np.sqrt(second_moment / (1 - 0.9**step)) + l1_penalty + 1e-9)
        )
        parameters -= step_size * first_moment / (1 - 0.8**step)
        weights = parameters[:num_features]
        parameters[:num_features] = np.sign(weights) * np.maximum(
            np.abs(weights) - step_size[:num_features] * l1_penalty, 0
        )
        parameters[num_features + 1 :] = np.maximum(
            parameters[num_features + 1 :], _MIN_THRESHOLD_GAP
        )
    return parameters[:num_features], np.cumsum(parameters[num_features:])
