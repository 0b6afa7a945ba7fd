"""A generative label model that combines the votes of noisy, correlated labelling functions into a label probability.

Given the label, each labelling function fires with a probability that may depend on one other function. These
dependencies form a maximum spanning forest over conditional mutual information (Chow and Liu, 1968), so redundant
functions are not double-counted. Both the forest and the probabilities are fitted by expectation maximization (EM) on
the counts of distinct vote patterns.
"""

from dataclasses import dataclass

import numpy as np

from tallywick.operators.matrix.solvers import NotConvergedError

_PSEUDO_COUNT = 0.1
_MIN_LINK_NATS = 1e-3
_CONVERGENCE_TOLERANCE = 1e-6
# Freeze the forest after this many iterations, since EM could oscillate forever between two equally good ones.
_FOREST_ROUNDS = 500


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _maximum_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum-weight spanning forest. A root is its own parent."""
    parents = np.zeros(len(weights), np.int64)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = (
            parent if cut_weights.max() > 0 else child
        ), True
    return parents


@dataclass(frozen=True)
class LabelModel:
    """Class priors, each labelling function's parent, and ``likelihoods[label, function, vote, parent's vote]``."""

    priors: np.ndarray
    parents: np.ndarray
    likelihoods: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        labelled: np.ndarray,
        unlabelled: np.ndarray,
        rounds: int = 50_000,
    ) -> "LabelModel":
        """Fit to 0/1 ``votes`` patterns with row counts ``labelled[pattern, label]`` and ``unlabelled[pattern]``.

        Known labels anchor the meaning of the latent label, so the total weight of the unlabelled rows is capped at
        that of the labelled rows. Without labels, initialization assumes that two votes indicate a positive.
        Raises ``NotConvergedError`` if the probabilities have not converged after ``rounds`` iterations.
        """
        if labelled.any():
            unlabelled = unlabelled * min(1, labelled.sum() / max(unlabelled.sum(), 1))
            probs = cls._from_counts(votes, labelled).posterior(votes)
        else:
            probs = np.minimum(votes.sum(axis=1) / 2, 1)
        model = None
        for iteration in range(rounds):
            counts = labelled + unlabelled[:, None] * np.column_stack(
                [1 - probs, probs]
            )
            model = cls._from_counts(
                votes, counts, model.parents if iteration >= _FOREST_ROUNDS else None
            )
            prev_probs, probs = probs, model.posterior(votes)
            if np.allclose(probs, prev_probs, rtol=0, atol=_CONVERGENCE_TOLERANCE):
                return model
        raise NotConvergedError(
            f"the label model has not settled after {rounds} rounds"
        )

    @classmethod
    def _from_counts(
        cls, votes: np.ndarray, counts: np.ndarray, parents: np.ndarray | None = None
    ) -> "LabelModel":
        n = votes.shape[1]
        one_hot = (
            np.stack([1 - votes, votes], axis=2)
            .reshape(len(votes), 2 * n)
            .astype(float)
        )
        pair_counts = (
            np.stack([one_hot.T * col @ one_hot for col in counts.T]).reshape(
                2, n, 2, n, 2
            )
            + _PSEUDO_COUNT
        )
        joint = pair_counts / pair_counts.sum(axis=(2, 4), keepdims=True)
        child_marginal = joint.sum(axis=4, keepdims=True)
        parent_marginal = joint.sum(axis=2, keepdims=True)
        totals = counts.sum(axis=0) + _PSEUDO_COUNT
        if parents is None:
            # An edge must pass both the Bayesian information criterion and a minimum mutual information threshold.
            gains = (
                pair_counts * np.log(joint / (child_marginal * parent_marginal))
            ).sum(axis=(0, 2, 4))
            parents = _maximum_spanning_forest(
                gains - max(np.log1p(totals.sum()), _MIN_LINK_NATS * totals.sum())
            )
        conditional = np.where(
            np.eye(n, dtype=bool)[:, None, :, None],
            child_marginal,
            joint / parent_marginal,
        )
        likelihoods = conditional[:, np.arange(n), :, parents, :].swapaxes(0, 1)
        return cls(totals / totals.sum(), parents, likelihoods)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        vote_likelihoods = self.likelihoods[
            :, np.arange(votes.shape[1]), votes, votes[:, self.parents]
        ]
        log_negative, log_positive = np.log(self.priors)[:, None] + np.log(
            vote_likelihoods
        ).sum(axis=2)
        return sigmoid(log_positive - log_negative)
