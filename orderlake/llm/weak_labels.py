"""Weak supervision: train a classifier from noisy labelers' votes, without labelled examples.

The label model follows Ratner et al., "Data Programming" (2016): given the true label, each
labeler that does not abstain is correct with its own probability. Both models are fitted only
on the counts of each vote and feature pattern, which Spark aggregates over the full dataset.
"""

import numpy as np

# Weight of the prior accuracies, as a pseudo-count of observed votes.
_PRIOR_VOTES = 20
_ITERATIONS = 100


def estimate_accuracies(
    votes: np.ndarray,
    counts: np.ndarray,
    known_positive: np.ndarray,
    priors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each pattern's probability of being positive.

    Uses expectation-maximisation, starting from the prior accuracies in ``priors``. ``votes`` has
    a row per pattern and a column per labeler: 1, -1, or 0 to abstain. Patterns flagged in
    ``known_positive`` have probability 1. Labelers with correlated errors would appear perfectly
    accurate, so each error rate is floored at a quarter of its prior error rate.
    """

    def compute_posteriors(accuracies: np.ndarray) -> np.ndarray:
        return np.where(known_positive, 1.0, _sigmoid(votes @ log_odds(accuracies)))

    accuracies = priors
    for _ in range(_ITERATIONS):
        posteriors = compute_posteriors(accuracies)[:, None]
        n_correct = counts @ ((votes > 0) * posteriors + (votes < 0) * (1 - posteriors))
        estimate = (n_correct + _PRIOR_VOTES * priors) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        accuracies = np.clip(estimate, 0.55, 1 - (1 - priors) / 4)
    return accuracies, compute_posteriors(accuracies)


def fit_classifier(
    features: np.ndarray,
    counts: np.ndarray,
    soft_labels: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression weights on soft labels, regularised towards ``prior_weights``.

    Each step maximises the quadratic bound of Jaakkola and Jordan, so it cannot overshoot.
    """
    weights = prior_weights
    for _ in range(_ITERATIONS):
        abs_logits = np.maximum(np.abs(features @ weights), 1e-6)
        curvature = counts * np.tanh(abs_logits / 2) / (2 * abs_logits)
        weights = np.linalg.solve(
            (features.T * curvature) @ features + np.eye(len(prior_weights)),
            features.T @ (counts * (soft_labels - 0.5)) + prior_weights,
        )
    return weights


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
