"""Estimate the reliability of noisy labellers from their agreement alone (Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np

BAD, GOOD, ABSTAIN = range(3)

# Vote pseudo-counts for bad and good documents: a weak prior that labellers tend to be correct.
_PRIOR_VOTES = np.array([[1.0, 0.5, 0.5], [0.1, 1.4, 0.5]])
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene label model.

    ``rates[label, labeller, vote]`` is the probability of a vote given the true label, and ``shares[label]`` is
    the class prior.
    """

    shares: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by expectation-maximisation on the distinct rows of ``votes``, weighted by document ``counts``."""
        one_hot_votes = np.eye(3)[votes]
        p_good = 1 / (1 + (votes == BAD).sum(axis=1) ** 2)
        for _ in range(_MAX_ITERATIONS):
            weights = np.stack([1 - p_good, p_good]) * counts
            tallies = (
                np.einsum("tp,plv->tlv", weights, one_hot_votes) + _PRIOR_VOTES[:, None]
            )
            model = cls(
                (weights.sum(axis=1) + 1) / (counts.sum() + 2),
                tallies / tallies.sum(axis=2, keepdims=True),
            )
            p_good, prev_p_good = model.posteriors(votes), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
                break
        return model

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the document is good for each row of votes."""
        log_ratio = np.log(self.rates[GOOD] / self.rates[BAD])[
            np.arange(votes.shape[1]), votes
        ].sum(axis=1)
        return sigmoid(log_ratio + np.log(self.shares[GOOD] / self.shares[BAD]))

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint_probs = self.shares[:, None, None] * self.rates[:, :, :ABSTAIN]
        return (
            joint_probs[BAD, :, BAD] + joint_probs[GOOD, :, GOOD]
        ) / joint_probs.sum(axis=(0, 2))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
