"""Generative label model for noisy, correlated labelling functions (voters) on a latent binary label.

Conditional on the label, the votes form a Chow-Liu tree: each voter depends on the voter whose vote
is most informative about its own. This avoids double-counting correlated voters. The tree and the
vote rates are learnt by expectation-maximisation (EM) from the counts of each vote pattern.
"""

from typing import NamedTuple

import numpy as np

# Prior probability that a voter fires when its vote would be correct or incorrect, respectively.
_PRIOR_RIGHT, _PRIOR_WRONG = 0.3, 0.01
_PRIOR_POSITIVE_SHARE = 0.1
_PRIOR_PSEUDOCOUNT = 1.0
_EM_ITERATIONS = 40


class LabelModel(NamedTuple):
    """Fitted model; ``rates[label, voter, parent vote]`` is the probability that the voter fires.

    A parent of -1 means no parent. ``accuracies`` holds each voter's accuracy when it does not
    abstain, and ``correlations`` the pairwise voter correlations conditional on the label.
    """

    positive_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        rates = self.rates[
            :, np.arange(votes.shape[1]), _parent_votes(votes, self.parents)
        ]
        negative, positive = np.where(votes, rates, 1 - rates).prod(axis=2)
        positive = positive * self.positive_share
        return positive / (positive + negative * (1 - self.positive_share))


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    known_labels: np.ndarray,
    is_positive_voter: np.ndarray,
) -> LabelModel:
    """Fit the model to vote patterns, their counts and their known labels (NaN if unlabelled).

    Labelled rows are upweighted to at least the total weight of the unlabelled rows, so they keep
    their influence regardless of corpus size.
    """
    is_labelled = ~np.isnan(known_labels)
    labelled_weight = max(
        counts[~is_labelled].sum() / max(counts[is_labelled].sum(), 1), 1
    )
    weights = np.where(is_labelled, counts * labelled_weight, counts)
    model = _run_m_step(
        votes, weights * is_labelled, np.nan_to_num(known_labels), is_positive_voter
    )
    for _ in range(_EM_ITERATIONS):
        labels = np.where(is_labelled, known_labels, model.posterior(votes))
        model = _run_m_step(votes, weights, labels, is_positive_voter)
    return model


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents < 0, 0, votes[:, parents])


def _run_m_step(
    votes: np.ndarray,
    weights: np.ndarray,
    labels: np.ndarray,
    is_positive_voter: np.ndarray,
) -> LabelModel:
    soft_counts = np.stack([weights * (1 - labels), weights * labels])
    totals = soft_counts.sum(axis=1)
    is_correct = np.stack([~is_positive_voter, is_positive_voter])
    # A voter that always abstains must not bias the posterior against the minority class.
    prior_strength = np.where(votes.any(axis=0), _PRIOR_PSEUDOCOUNT, 1e-9)
    prior = np.where(is_correct, _PRIOR_RIGHT, _PRIOR_WRONG) * prior_strength
    vote_counts = soft_counts @ votes + prior

    one_hot_votes = np.stack([1 - votes, votes], axis=2)
    joint = np.einsum(
        "yn,nia,njb->yijab", soft_counts, one_hot_votes, one_hot_votes, optimize=True
    )
    parents = _maximum_spanning_tree(
        _mutual_information(joint), least=np.log(totals.sum() + 1)
    )
    parent_votes = _parent_votes(votes, parents)
    rates = [
        (soft_counts @ (votes * (parent_votes == vote)) + prior)
        / (soft_counts @ (parent_votes == vote) + _PRIOR_PSEUDOCOUNT)
        for vote in (0, 1)
    ]
    return LabelModel(
        positive_share=(totals[1] + _PRIOR_POSITIVE_SHARE) / (totals.sum() + 1),
        parents=parents,
        rates=np.stack(rates, axis=2),
        accuracies=(vote_counts * is_correct).sum(axis=0) / vote_counts.sum(axis=0),
        correlations=_correlations(joint),
    )


def _counts_under_independence(joint: np.ndarray) -> np.ndarray:
    """Return expected ``[label, voter, voter, vote, vote]`` counts for independent voters."""
    totals = np.maximum(joint.sum(axis=(3, 4), keepdims=True), 1e-12)
    return joint.sum(axis=4, keepdims=True) * joint.sum(axis=3, keepdims=True) / totals


def _mutual_information(joint: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gain from modelling a dependency between each pair of voters."""
    return (
        joint * np.log((joint + 1e-12) / (_counts_under_independence(joint) + 1e-12))
    ).sum(axis=(0, 3, 4))


def _correlations(joint: np.ndarray) -> np.ndarray:
    covariances = (joint - _counts_under_independence(joint))[..., 1, 1].sum(axis=0)
    std_devs = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
    return covariances / np.outer(std_devs, std_devs)


def _maximum_spanning_tree(gains: np.ndarray, least: float) -> np.ndarray:
    """Return parents in the maximum spanning tree, keeping only edges with gain above ``least``."""
    parents = np.full(len(gains), -1)
    in_tree = np.arange(len(gains)) == 0
    while not in_tree.all():
        candidate_gains = np.where(np.outer(in_tree, ~in_tree), gains, -np.inf)
        parent, child = np.unravel_index(
            candidate_gains.argmax(), candidate_gains.shape
        )
        in_tree[child] = True
        if gains[parent, child] > least:
            parents[child] = parent
    return parents
