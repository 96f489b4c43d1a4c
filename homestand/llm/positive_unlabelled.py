"""Positive-unlabelled (PU) learning of a linear classifier.

Training data is a histogram: one row of ``features`` per distinct feature vector, with its counts of positive and
unlabelled examples. Every risk below is therefore exact for the whole corpus.
"""

import math
from collections.abc import Callable

import numpy as np

_STEPS = 600
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 2e-4
_CONFIDENCE = 0.9


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def estimate_prior(
    features: np.ndarray, positive_counts: np.ndarray, unlabelled_counts: np.ndarray
) -> float:
    """Estimate the fraction of positives in the unlabelled data using best bin estimation (Garg et al., 2021).

    A logistic model ranks examples by how much they resemble the positives. Its top bin is almost all positive, so
    the prior is the fraction of unlabelled examples in that bin divided by the fraction of positives in it. The bin
    is chosen to minimise the upper confidence bound of this ratio.
    """
    p = positive_counts / positive_counts.sum()
    u = unlabelled_counts / unlabelled_counts.sum()
    weights = _run_adam(features, lambda scores: u * scores - p * (1 - scores))
    ranking = np.argsort(-(features @ weights), kind="stable")
    cumulative_p = np.maximum(np.cumsum(p[ranking]), 1e-12)
    cumulative_u = np.cumsum(u[ranking])
    error_bound = sum(
        math.sqrt(math.log(4 / (1 - _CONFIDENCE)) / (2 * n.sum()))
        for n in (positive_counts, unlabelled_counts)
    )
    best_bin = np.argmin((cumulative_u + error_bound) / cumulative_p)
    return float(min(1.0, cumulative_u[best_bin] / cumulative_p[best_bin]))


def minimise_risk(
    features: np.ndarray,
    positive_counts: np.ndarray,
    unlabelled_counts: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under the sigmoid loss (Kiryo et al., 2017).

    The risk is ``prior * R(positives as 1) + max(0, R(unlabelled as 0) - prior * R(positives as 0))``. The
    difference is an unbiased estimate of the loss on the negatives. It only goes below zero through overfitting, in
    which case the optimiser takes a gradient ascent step on that term instead.
    """
    positive_weights = prior * positive_counts / positive_counts.sum()
    negative_weights = unlabelled_counts / unlabelled_counts.sum() - positive_weights

    def compute_risk_gradient(scores: np.ndarray) -> np.ndarray:
        coefficients = (
            negative_weights - positive_weights
            if negative_weights @ scores >= 0
            else -negative_weights
        )
        return coefficients * scores * (1 - scores)

    # The sigmoid loss saturates far from the decision boundary, so warm-start from the class-balanced solution.
    balanced_coefficients = negative_weights / max(
        1 - prior, 0.01
    ) - positive_weights / max(prior, 0.01)
    initial_weights = _run_adam(
        features, lambda scores: balanced_coefficients * scores * (1 - scores) / 2
    )
    return _run_adam(features, compute_risk_gradient, initial_weights)


def _run_adam(
    features: np.ndarray,
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray | None = None,
) -> np.ndarray:
    """Run Adam with weight decay. ``gradient_fn`` maps scores to the loss gradient with respect to each row's logit."""
    weights = (
        np.zeros(features.shape[1]) if initial_weights is None else initial_weights
    )
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        gradient = (
            gradient_fn(sigmoid(features @ weights)) @ features
            + _WEIGHT_DECAY * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights = weights - _LEARNING_RATE * first_moment / (1 - 0.9**step) / (
            np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
        )
    return weights
