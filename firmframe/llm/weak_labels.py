"""Weak supervision label model and logistic regression used to train the quality classifier."""

from dataclasses import dataclass

import numpy as np

# Labelling function votes. BAD and GOOD are also the true class indices.
BAD, GOOD, ABSTAIN = range(3)

# Pseudocounts per true class. Assuming better-than-random labelling functions prevents label switching.
_VOTE_PSEUDOCOUNTS = np.array([[2.0, 0.5, 1.0], [0.1, 2.0, 1.0]])


@dataclass(frozen=True)
class LabelModel:
    """Label model that assumes votes are conditionally independent given the true class.

    ``class_shares[c]`` is the prior of class c, and ``vote_chances[i, c, vote]`` is P(vote | c) for
    labelling function i.
    """

    class_shares: np.ndarray
    vote_chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of ``GOOD`` for each row of votes."""
        log_likelihood_ratios = np.log(
            self.vote_chances[:, GOOD] / self.vote_chances[:, BAD]
        )
        prior_log_odds = np.log(self.class_shares[GOOD] / self.class_shares[BAD])
        return sigmoid(
            prior_log_odds
            + log_likelihood_ratios[np.arange(votes.shape[1]), votes].sum(axis=1)
        )

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labelling function, excluding abstentions."""
        joint_probs = self.vote_chances[:, :, :ABSTAIN] * self.class_shares[:, None]
        return np.trace(joint_probs, axis1=1, axis2=2) / joint_probs.sum(axis=(1, 2))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
) -> LabelModel:
    """Fit the model by expectation-maximisation on distinct vote patterns, weighted by document ``counts``."""
    weighted_votes = np.eye(3)[votes] * counts[:, None, None]
    # Initialize from BAD votes only, because a document with one type of defect passes most checks.
    prob_good = 0.5 ** (votes == BAD).sum(axis=1) ** 2
    while True:
        class_probs = np.stack([1 - prob_good, prob_good], axis=1)
        vote_counts = (
            np.einsum("pc,plv->lcv", class_probs, weighted_votes) + _VOTE_PSEUDOCOUNTS
        )
        class_counts = counts @ class_probs + 1
        model = LabelModel(
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        prev_prob_good = prob_good
        prob_good = model.posterior(votes)
        if np.abs(prob_good - prev_prob_good).max(initial=0) < tolerance:
            return model


def fit_logistic_regression(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    n_features: int,
    l2_penalty: float = 1e-5,
    n_steps: int = 150,
) -> np.ndarray:
    """Fit weights to a sparse COO matrix and soft targets using Nesterov accelerated gradient descent."""
    weights = lookahead = np.zeros(n_features)
    # The curvature of the loss is at most a quarter of the largest squared row norm.
    step_size = 4 / np.bincount(row_indices, values**2).max(initial=1)
    for step in range(n_steps):
        errors = (
            sigmoid(
                np.bincount(
                    row_indices, lookahead[feature_indices] * values, len(targets)
                )
            )
            - targets
        )
        gradient = np.bincount(
            feature_indices, errors[row_indices] * values, n_features
        ) / max(1, len(targets))
        prev_weights = weights
        weights = lookahead - step_size * (gradient + l2_penalty * lookahead)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
