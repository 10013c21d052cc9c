"""A generative label model that estimates the reliability of noisy voters from their agreement.

Every document has a latent binary class, where positive means it should be flagged. Each voter (labelling function)
returns FLAG, PASS or ABSTAIN. As in Dawid and Skene (1979), each voter has its own class-conditional flag probability,
and abstentions are uninformative. Correlated voters are modelled by a Chow-Liu forest, in which a voter's
probabilities are also conditioned on its parent's vote.

Spark aggregates document counts by vote pattern, and expectation-maximisation (EM) runs on these counts. All documents
therefore contribute to the fit, while at most 3 ** (voters + 1) rows are collected to the driver.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, tanh

PASS, FLAG, ABSTAIN = 0, 1, 2

# Priors: a voter flags 1% of negative and 20% of positive documents, and 10% of documents are positive. These
# pseudocounts prevent label switching and regularise the estimates on small inputs.
_VOTE_PSEUDOCOUNTS = np.array([[99.0, 1.0], [4.0, 1.0]])
_CLASS_PSEUDOCOUNTS = np.array([9.0, 1.0])
# Documents needed per parent vote for a voter's conditional and marginal estimates to have equal weight.
_SHRINKAGE = 5.0
# Lower bound on vote probabilities regardless of corpus size, so that no single voter can veto the others.
_MIN_PROBABILITY = 0.002
# Class-conditional mutual information threshold, in nats, for treating two voters as correlated.
_MIN_MUTUAL_INFORMATION = 1e-3
# Critical value for independence at p = 0.001; two 3x3 contingency tables have 8 degrees of freedom.
_CRITICAL_CHI_SQUARED = 26.1
# Correlations alone can explain agreement, so this fraction of the weight keeps fixed class assignments while they are
# fitted. The assignments come from the labels or, where these are missing, from the independent-voter model.
_ANCHORED_SHARE = 0.75
_LABELS_FOR_HALF_WEIGHT = 100
_CORRELATED_ITERATIONS = 10
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert `log_odds` to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LabelModel:
    """The fitted positive-class prior and per-voter parameters.

    `chances[voter, class, parent_vote, vote]` is the conditional probability of PASS or FLAG. A root voter is its own
    parent and has the same probabilities for all three parent votes. `accuracies` holds the expected fraction of
    correct votes, and `correlations` the pairwise class-conditional mutual information.
    """

    flag_share: float
    parents: np.ndarray
    chances: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def _evidence(self) -> np.ndarray:
        """Return log-likelihood ratios indexed by voter, parent vote and vote."""
        return np.pad(
            np.log(self.chances[:, 1] / self.chances[:, 0]), [(0, 0), (0, 0), (0, 1)]
        )

    def _prior_log_odds(self) -> float:
        return float(np.log(self.flag_share / (1 - self.flag_share)))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of `votes`."""
        log_ratios = self._evidence()
        terms = (
            log_ratios[voter, votes[:, parent], votes[:, voter]]
            for voter, parent in enumerate(self.parents)
        )
        return logistic(sum(terms, self._prior_log_odds()))

    def posterior_column(self, votes: Column) -> Column:
        """Return the posterior probability of the positive class for an array column of votes."""
        terms = (
            lit(log_ratios.ravel().tolist())[votes[int(parent)] * 3 + votes[voter]]
            for voter, (parent, log_ratios) in enumerate(
                zip(self.parents, self._evidence(), strict=True)
            )
        )
        return 0.5 + 0.5 * tanh(sum(terms, lit(self._prior_log_odds())) / 2)


def fit_label_model(
    votes_df: DataFrame, n_voters: int, *, correlated: bool = False
) -> LabelModel:
    """Fit the model to one row per document, with a `votes` array and an optional `label` column.

    A label of 0 or 1 fixes the document's class, and null leaves it latent. Empty input returns the priors.
    """
    label = col("label") if "label" in votes_df.columns else lit(None)
    patterns = (
        votes_df.groupBy("votes", label.cast("double").alias("label")).count().toArrow()
    )
    votes = (
        patterns["votes"].combine_chunks().flatten().to_numpy().reshape(-1, n_voters)
    )
    labels = patterns["label"].to_numpy()
    counts = patterns["count"].to_numpy()
    order = np.lexsort([labels, *votes.T])
    return fit_vote_patterns(
        votes[order], counts[order], labels[order], correlated=correlated
    )


def fit_vote_patterns(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, *, correlated: bool
) -> LabelModel:
    """Fit the model to the patterns in `votes`, weighted by `counts`. Missing `labels` are NaN."""

    def compute_responsibilities(flag_probs: np.ndarray) -> np.ndarray:
        positive_probs = np.where(np.isnan(labels), flag_probs, labels)
        return np.stack([1 - positive_probs, positive_probs])

    responsibilities = compute_responsibilities(
        np.minimum((votes == FLAG).sum(axis=1) / 2, 1)
    )
    for _ in range(_MAX_ITERATIONS):
        model = _m_step(
            votes, responsibilities * counts, np.zeros((votes.shape[1],) * 2)
        )
        previous = responsibilities
        responsibilities = compute_responsibilities(model.posterior(votes))
        if np.abs(responsibilities - previous).max(initial=0) < _TOLERANCE:
            break

    anchor_counts = responsibilities * _anchor_weights(counts, ~np.isnan(labels))
    for _ in range(_CORRELATED_ITERATIONS if correlated else 0):
        weighted_counts = (
            _ANCHORED_SHARE * anchor_counts
            + (1 - _ANCHORED_SHARE) * responsibilities * counts
        )
        model = _m_step(
            votes,
            weighted_counts,
            _conditional_mutual_information(votes, weighted_counts, counts),
        )
        responsibilities = compute_responsibilities(model.posterior(votes))
    return model


def _anchor_weights(counts: np.ndarray, is_labelled: np.ndarray) -> np.ndarray:
    """Reweight `counts` towards labelled documents as their number grows, preserving the total weight."""
    n_labelled = counts[is_labelled].sum()
    n_unlabelled = counts[~is_labelled].sum()
    label_weight = n_labelled / (n_labelled + _LABELS_FOR_HALF_WEIGHT)
    return counts * np.where(
        is_labelled,
        1 + label_weight * n_unlabelled / max(n_labelled, 1),
        1 - label_weight,
    )


def _contingency_table(
    votes_a: np.ndarray, votes_b: np.ndarray, weighted_counts: np.ndarray
) -> np.ndarray:
    """Return expected document counts indexed by class, vote in `votes_a` and vote in `votes_b`."""
    return np.stack(
        [
            np.bincount(votes_a * 3 + votes_b, weights, 9).reshape(3, 3)
            for weights in weighted_counts
        ]
    ).astype(float)


def _m_step(
    votes: np.ndarray, weighted_counts: np.ndarray, correlations: np.ndarray
) -> LabelModel:
    """Estimate the model parameters from the expected document counts per class and vote pattern."""
    parents = _maximum_spanning_forest(correlations)
    tables = [
        _contingency_table(votes[:, parent], votes[:, voter], weighted_counts)
        for voter, parent in enumerate(parents)
    ]
    vote_counts = np.stack(tables)[..., :ABSTAIN]
    totals = vote_counts.sum(axis=2) + _VOTE_PSEUDOCOUNTS
    marginal_probs = (totals / totals.sum(axis=2, keepdims=True))[:, :, None]
    vote_counts[parents == np.arange(len(parents))] = 0
    vote_probs = (vote_counts + _SHRINKAGE * marginal_probs) / (
        vote_counts.sum(axis=3, keepdims=True) + _SHRINKAGE
    )
    vote_probs = vote_probs.clip(_MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
    class_counts = weighted_counts.sum(axis=1) + _CLASS_PSEUDOCOUNTS
    accuracies = totals.trace(axis1=1, axis2=2) / totals.sum(axis=(1, 2))
    return LabelModel(
        float(class_counts[1] / class_counts.sum()),
        parents,
        vote_probs,
        accuracies,
        correlations,
    )


def _conditional_mutual_information(
    votes: np.ndarray, weighted_counts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the class-conditional mutual information of each voter pair, minus a sampling noise threshold."""
    weights = weighted_counts.sum(axis=0) / max(weighted_counts.sum(), 1)
    noise_threshold = _CRITICAL_CHI_SQUARED / 2 * (weights**2 / counts).sum()
    mutual_info = np.zeros((votes.shape[1],) * 2)
    for i, j in combinations(range(votes.shape[1]), 2):
        observed = _contingency_table(votes[:, i], votes[:, j], weighted_counts) + 1e-9
        expected = (
            observed.sum(1, keepdims=True)
            * observed.sum(2, keepdims=True)
            / observed.sum((1, 2), keepdims=True)
        )
        mutual_info[i, j] = mutual_info[j, i] = (
            observed * np.log(observed / expected)
        ).sum() / observed.sum()
    return np.maximum(mutual_info - noise_threshold, 0)


def _maximum_spanning_forest(correlations: np.ndarray) -> np.ndarray:
    """Return each voter's parent in a maximum spanning forest of above-threshold correlations (Prim's algorithm)."""
    parents = np.arange(len(correlations))
    best_weights = np.full(len(correlations), _MIN_MUTUAL_INFORMATION)
    unvisited = np.ones(len(correlations), bool)
    while unvisited.any():
        voter = np.where(unvisited, best_weights, -1).argmax()
        unvisited[voter] = False
        improved = unvisited & (correlations[voter] > best_weights)
        parents[improved], best_weights[improved] = voter, correlations[voter, improved]
    return parents
