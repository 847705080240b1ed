"""Generative label model for weak supervision with few or no true labels (Ratner et al., 2016).

Votes are conditioned on a latent label. Each voter (labelling function) may also depend on one
other, so that correlated voters are not double-counted. Expectation maximisation (EM) estimates
each voter's rates and the dependency tree that maximises conditional mutual information (Chow and
Liu, 1968). The only corpus statistic required is the frequency of each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Priors: the log-odds of a text with no votes, the rate at which a voter fires on the opposite
# class, and the strength of these priors as a pseudocount of texts.
_NO_VOTE_LOG_ODDS = -3.0
_FALSE_POSITIVE_RATE = 0.005
_PRIOR_PSEUDOCOUNT = 2.0
_EM_ITERATIONS = 100


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model with tree-structured dependencies between voters.

    ``rates[label, voter, parent_vote]`` is the probability that a voter fires; the root's parent
    is -1. ``accuracies`` is the probability that each vote is correct, and ``correlations`` is the
    within-class correlation matrix of the voters.
    """

    toxic_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        prior_logits: np.ndarray,
    ) -> LabelModel:
        """Fit binary vote patterns weighted by ``counts``. ``labels`` is NaN where unlabelled."""
        votes = votes.astype(float)
        probs = logistic(_NO_VOTE_LOG_ODDS + votes @ prior_logits)
        for _ in range(_EM_ITERATIONS):
            probs = np.where(np.isnan(labels), probs, labels)
            model = cls._maximised(
                votes, counts * np.stack([1 - probs, probs]), prior_logits
            )
            probs = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic class for each row of votes."""
        rates = self.rates[
            :, np.arange(votes.shape[1]), _get_parent_votes(votes, self.parents)
        ]
        log_p_clean, log_p_toxic = np.log(np.where(votes > 0, rates, 1 - rates)).sum(
            axis=2
        )
        return logistic(
            np.log(self.toxic_share / (1 - self.toxic_share))
            + log_p_toxic
            - log_p_clean
        )

    @classmethod
    def _maximised(
        cls, votes: np.ndarray, weights: np.ndarray, prior_logits: np.ndarray
    ) -> LabelModel:
        """Run the M-step, given the expected text counts ``weights[label, row]``."""
        class_counts = weights.sum(axis=1)
        prior_rates = logistic(
            np.log(_FALSE_POSITIVE_RATE)
            + np.maximum(np.stack([-prior_logits, prior_logits]), 0)
        )
        marginals = (weights @ votes + _PRIOR_PSEUDOCOUNT * prior_rates) / (
            class_counts[:, None] + _PRIOR_PSEUDOCOUNT
        )
        states = np.stack([1 - votes, votes])
        # joint[label, a, b, i, j] counts the texts where voter i is in state a and voter j in b.
        joint = np.array(
            [[[(a.T * w) @ b for b in states] for a in states] for w in weights]
        )
        parents = _build_max_spanning_tree(_mutual_information(joint))

        parent_mask = np.stack(
            [_get_parent_votes(votes, parents) == state for state in (0, 1)], axis=2
        )
        parent_counts = np.tensordot(weights, parent_mask, 1)
        vote_counts = np.tensordot(weights, parent_mask * votes[:, :, None], 1)
        rates = (vote_counts + _PRIOR_PSEUDOCOUNT * marginals[:, :, None]) / (
            parent_counts + _PRIOR_PSEUDOCOUNT
        )

        toxic_count = class_counts[1] + _PRIOR_PSEUDOCOUNT * logistic(_NO_VOTE_LOG_ODDS)
        p_toxic = toxic_count / (class_counts.sum() + _PRIOR_PSEUDOCOUNT)
        p_toxic_given_vote = (
            p_toxic
            * marginals[1]
            / (p_toxic * marginals[1] + (1 - p_toxic) * marginals[0])
        )
        accuracies = np.where(
            prior_logits > 0, p_toxic_given_vote, 1 - p_toxic_given_vote
        )
        return cls(
            p_toxic, parents, rates, accuracies, _compute_correlations(votes, weights)
        )


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents >= 0, votes[:, parents], 0).astype(int)


def _mutual_information(joint: np.ndarray) -> np.ndarray:
    """Return each voter pair's mutual information given the label, scaled by the text count."""
    joint = joint + 1e-9
    marginal_a = joint.sum(axis=2, keepdims=True)
    marginal_b = joint.sum(axis=1, keepdims=True)
    expected = marginal_a * marginal_b / joint.sum(axis=(1, 2), keepdims=True)
    return (joint * np.log(joint / expected)).sum(axis=(0, 1, 2))


def _build_max_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at 0 (Prim's algorithm)."""
    parents = np.full(len(edge_weights), -1)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def _compute_correlations(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    covariances = 1e-9 * np.eye(votes.shape[1])
    for row_weights in weights:
        centred = votes - row_weights @ votes / max(row_weights.sum(), 1e-9)
        covariances += (centred.T * row_weights) @ centred
    std_devs = np.sqrt(np.diag(covariances))
    return covariances / np.outer(std_devs, std_devs)
