"""Weak supervision: learn from noisy labelers without ground truth (Dawid and Skene, 1979; Ratner et al., 2016).

Both models are fitted on distinct rows weighted by ``counts``, so their cost is independent of corpus size.
"""

from __future__ import annotations

import numpy as np

# Prior on labeler accuracy: its mean, and its strength as a pseudo-count of votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 20
MAX_ACCURACY = 0.99
_TOLERANCE, _MAX_STEPS = 1e-9, 1000


def log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities. The inverse of ``log_odds``."""
    return (1 + np.tanh(logits / 2)) / 2


def estimate_reliability(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each row's probability of being positive by expectation-maximization.

    ``votes`` has one column per labeler: 1 for positive, -1 for negative, 0 to abstain. Labelers are assumed to make
    independent errors and to be no worse than random. The class prior is fixed at 50/50, because on a highly imbalanced
    corpus a learned prior would outweigh the votes for the minority class.
    """
    accuracy = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(_MAX_STEPS):
        positive_prob = sigmoid(votes @ log_odds(accuracy))
        expected_correct = (counts * positive_prob) @ (votes > 0) + (
            counts * (1 - positive_prob)
        ) @ (votes < 0)
        new_accuracy = (expected_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        prev_accuracy = accuracy
        accuracy = np.clip(new_accuracy, 0.5, MAX_ACCURACY)
        if np.abs(accuracy - prev_accuracy).max() < _TOLERANCE:
            break
    return accuracy, sigmoid(votes @ log_odds(accuracy))


def fit_classifier(
    features: np.ndarray,
    soft_labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression on soft labels and return its weights, L2-regularized toward ``prior_weights``."""
    reg_strength = max(1.0, counts.sum() / 1000)

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return counts @ (
            np.logaddexp(0, logits) - soft_labels * logits
        ) + reg_strength / 2 * np.sum((weights - prior_weights) ** 2)

    weights = prior_weights
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - soft_labels)) + reg_strength * (
            weights - prior_weights
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + reg_strength * np.eye(len(prior_weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def estimate_cue_probabilities(
    detected_counts: np.ndarray, unlabeled_counts: np.ndarray, recall: float
) -> np.ndarray:
    """Estimate, for each cue, the probability that a candidate is positive given that all labelers abstain.

    Labelers that inspect only the value have the same ``recall`` after every cue, so the number of positives detected
    after a cue implies the number missed (Elkan and Noto, 2008). Estimates for rare cues are shrunk toward zero.
    """
    missed_counts = detected_counts * (1 - recall) / recall
    return np.minimum(
        np.minimum(missed_counts, unlabeled_counts)
        / (unlabeled_counts + PRIOR_VOTES / 2),
        MAX_ACCURACY,
    )
