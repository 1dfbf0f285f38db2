"""Labels from several unreliable labellers, by expectation-maximisation.

Each labeller votes 1 (yes), -1 (no) or 0 (abstains).  What matters of a table
is only how often each combination of votes occurs, so Spark counts the
combinations over all rows and the estimation runs on that small table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class VoteModel:
    """``prior``: share of yes; ``right_yes``, ``right_no``: how often a vote is right on either class."""

    prior: float
    right_yes: np.ndarray
    right_no: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of yes for each row of ``votes``."""
        yes, no = np.log(self.prior), np.log1p(-self.prior)
        up, down = votes == 1, votes == -1
        odds = (yes - no) + up @ np.log(self.right_yes / (1 - self.right_no)) + down @ np.log((1 - self.right_yes) / self.right_no)
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def fit_votes(votes: np.ndarray, counts: np.ndarray, prior: float = 0.5, right_yes: float = 0.8, right_no: float = 0.8,
              steps: int = 50) -> VoteModel:
    """Estimate every labeller's reliability from vote combinations and their counts.

    ``prior``, ``right_yes`` and ``right_no`` are the first guesses.  A low
    ``right_no`` suits labellers that each know one kind of fault and call
    everything else good.  Ten imagined votes like the first guess keep
    estimates apart from 0 and 1, and define the result for an empty table.
    """
    n, least = votes.shape[1], min(0.5, right_no / 2)
    model = VoteModel(prior, np.full(n, right_yes), np.full(n, right_no))
    for _ in range(steps):
        yes = model.posterior(votes) * counts
        no = counts - yes
        of_yes = (yes @ (votes == 1) + 10 * right_yes) / (yes @ (votes != 0) + 10)
        of_no = (no @ (votes == -1) + 10 * right_no) / (no @ (votes != 0) + 10)
        # Without the lower limits, labellers that are mostly wrong could swap the classes.
        model = VoteModel(float((yes.sum() + 10 * prior) / (counts.sum() + 10)),
                          np.clip(of_yes, 0.5, 0.999), np.clip(of_no, least, 0.999))
    return model


def fit_logistic(features: np.ndarray, target: np.ndarray, counts: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic model for soft targets, by Newton steps; the first feature is the constant 1."""
    w = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        gradient = features.T @ (counts * (target - p)) - ridge * w
        curve = (features * (counts * p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, gradient)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w
