"""Weak supervision: train a classifier from noisy labelers' votes, without ground-truth labels.

Both steps need only the frequency of each pattern of votes and features, which Spark aggregates
over all rows. Their input is bounded by the number of patterns, regardless of corpus size
(Ratner et al., "Data programming: creating large training sets, quickly", 2016).
"""

from __future__ import annotations

import numpy as np

from sitewarden.llm.odds import log_odds, sigmoid

# Priors: the weight of each labeler's prior reliability, as a pseudo-count of overlapping votes,
# and the positive-class probability when all labelers abstain.
_PRIOR_VOTES = 20
_UNSUPPORTED = 0.15

# Labelers are assumed to be better than chance, which prevents label switching.
_RELIABILITY_BOUNDS = (0.6, 0.99)
_ITERATIONS = 200


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation.

    Each row of `votes` holds 1 (positive), -1 (negative) or 0 (abstain), and occurs `counts` times.
    A single vote says nothing about its labeler, so only rows with multiple votes are counted.
    """
    has_voted = votes != 0
    weights = counts * (has_voted.sum(axis=1) > 1)
    reliabilities = priors
    for _ in range(_ITERATIONS):
        probs = soft_labels(votes, reliabilities)[:, None]
        expected_correct = weights @ (has_voted * np.where(votes > 0, probs, 1 - probs))
        reliabilities = (expected_correct + _PRIOR_VOTES * priors) / (
            weights @ has_voted + _PRIOR_VOTES
        )
        reliabilities = reliabilities.clip(*_RELIABILITY_BOUNDS)
    return reliabilities


def soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return each row's positive-class probability, assuming independent labeler errors."""
    return np.where(
        votes.any(axis=1), sigmoid(votes @ log_odds(reliabilities)), _UNSUPPORTED
    )


def fit_classifier(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft targets, with an L2 penalty centred on `prior`.

    Each step is scaled by the inverse of an upper bound on the Hessian, so it never overshoots.
    """
    inv_hessian_bound = np.linalg.inv(
        features.T * counts @ features / 4 + np.eye(len(prior))
    )
    weights = prior
    for _ in range(10 * _ITERATIONS):
        errors = counts * (sigmoid(features @ weights) - targets)
        weights = weights - inv_hessian_bound @ (errors @ features + weights - prior)
    return weights
