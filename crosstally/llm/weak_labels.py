"""Weak supervision. ``votes`` has one row per sample and one column per labeler: 1, -1, or 0 to abstain."""

from __future__ import annotations

import numpy as np

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 20
ACCURACY_RANGE = (0.55, 0.99)

NO_FEATURE = 0
DESCENT_STEPS = 200


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def vote_weights(accuracies: np.ndarray) -> np.ndarray:
    """Return the log odds contributed by each labeler's vote, assuming independent errors."""
    return np.log(accuracies / (1 - accuracies))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, max_steps: int = 1000
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximization.

    Row ``i`` occurs ``counts[i]`` times. Each iteration infers labels from the accuracies, then accuracies from the
    labels. A single vote can only reinforce the current estimate, so only samples with multiple votes are used.
    """
    counts = np.where(np.count_nonzero(votes, axis=1) > 1, counts, 0)
    total_votes = counts @ (votes != 0) + PRIOR_VOTES
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(max_steps):
        positive_counts = counts * probability(votes @ vote_weights(accuracies))
        correct_votes = (
            positive_counts @ (votes > 0)
            + (counts - positive_counts) @ (votes < 0)
            + PRIOR_ACCURACY * PRIOR_VOTES
        )
        accuracies, prev_accuracies = (
            np.clip(correct_votes / total_votes, *ACCURACY_RANGE),
            accuracies,
        )
        if np.allclose(accuracies, prev_accuracies, rtol=0, atol=1e-7):
            break
    return accuracies


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior_weights: np.ndarray,
    offset: float,
    l2_penalty: float = 2.0,
) -> np.ndarray:
    """Fit logistic regression weights to soft labels, with a fixed ``offset`` added to the log odds.

    Row ``i`` of ``features`` lists the feature ids of sample ``i``, padded with ``NO_FEATURE``. Weights are
    L2-regularized towards ``prior_weights``. Each step is scaled by a curvature bound, so it cannot overshoot.
    """
    sample_ids, positions = np.nonzero(features != NO_FEATURE)
    feature_ids = features[sample_ids, positions]
    curvature = (
        np.bincount(
            feature_ids, np.bincount(sample_ids)[sample_ids], len(prior_weights)
        )
        / 4
        + l2_penalty
    )
    weights = prior_weights.copy()
    for _ in range(DESCENT_STEPS):
        errors = (
            probability(
                offset + np.bincount(sample_ids, weights[feature_ids], len(labels))
            )
            - labels
        )
        gradient = np.bincount(
            feature_ids, errors[sample_ids], len(prior_weights)
        ) + l2_penalty * (weights - prior_weights)
        weights -= gradient / curvature
    return weights
