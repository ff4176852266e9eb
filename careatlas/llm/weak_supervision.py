"""Train a classifier from the votes of labeling functions of unknown reliability.

Spark counts the candidates per combination of votes and traits. These counts are sufficient
statistics for both models, and the number of combinations is independent of the corpus size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strength of each labeler's reliability prior, as a pseudo-count of verified votes.
PRIOR_VOTES = 50
# Traits are regularized more strongly than votes, so they are decisive only with ample evidence.
VOTE_RIDGE, TRAIT_RIDGE = 0.01, 1.0
TOLERANCE = 1e-8
MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class LabelModel:
    """The estimated accuracy of each labeler and the weights of the final logistic classifier."""

    reliabilities: Mapping[str, float]
    vote_weights: Mapping[str, float]
    trait_weights: Mapping[str, float]

    @classmethod
    def fit(cls, candidates: DataFrame, priors: Mapping[str, float]) -> LabelModel:
        """Fit the model on all candidates, without ground-truth labels.

        ``candidates`` has one column per labeler in ``priors``, holding 1, -1 or 0 (abstain), and
        ``traits``, an array of strings from a small fixed set. Expectation-maximization estimates
        the reliabilities, starting from the priors. The resulting posterior probabilities serve as
        soft labels for training a classifier on votes and traits.
        """
        labelers = list(priors)
        rows = sorted(
            candidates.groupBy(F.array(*labelers), "traits").count().collect()
        )
        votes = np.array([row[0] for row in rows], float).reshape(
            len(rows), len(labelers)
        )
        counts = np.array([row[2] for row in rows], float)
        reliabilities = _estimate_reliabilities(
            votes, counts, np.array(list(priors.values()))
        )

        traits = sorted({trait for row in rows for trait in row[1]})
        trait_indicators = np.array(
            [[trait in row[1] for trait in traits] for row in rows], float
        )
        weights = _fit_logistic_regression(
            np.hstack([votes, trait_indicators.reshape(len(rows), len(traits))]),
            _compute_posteriors(votes, reliabilities),
            counts,
            np.repeat([VOTE_RIDGE, TRAIT_RIDGE], [len(labelers), len(traits)]),
        ).tolist()
        return cls(
            dict(zip(labelers, reliabilities.tolist())),
            dict(zip(labelers, weights)),
            dict(zip(traits, weights[len(labelers) :])),
        )

    def probability(self) -> Column:
        """Return the predicted probability that a candidate is positive."""
        terms = [F.col(name) * weight for name, weight in self.vote_weights.items()] + [
            F.array_contains("traits", trait).cast("int") * weight
            for trait, weight in self.trait_weights.items()
        ]
        return 1 / (1 + F.exp(-sum(terms)))


def _compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return P(positive) per vote combination, assuming independent votes and a uniform prior."""
    return _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def _estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    # Ignore single-vote rows: they fit any reliability and would only slow convergence.
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    current = priors
    for _ in range(MAX_ITERATIONS):
        posteriors = _compute_posteriors(votes, current)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        estimate = (expected_correct + PRIOR_VOTES * priors) / (
            counts @ np.abs(votes) + PRIOR_VOTES
        )
        # Assume no labeler is worse than random; otherwise the two classes could be swapped.
        previous = current
        current = np.maximum(estimate, 0.5)
        if np.abs(current - previous).max() < TOLERANCE:
            break
    return current


def _fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    l2_penalties: np.ndarray,
) -> np.ndarray:
    """Fit L2-regularized weights by Newton's method, on count-weighted rows with soft targets."""
    weights = np.zeros(features.shape[1])
    for _ in range(MAX_ITERATIONS):
        fitted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (fitted - targets)) + l2_penalties * weights
        hessian = (features.T * (counts * fitted * (1 - fitted))) @ features + np.diag(
            l2_penalties
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < TOLERANCE:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
