"""Gradient-boosted trees for binary classification, small enough to serialize with a task and score NumPy arrays."""

from dataclasses import dataclass

import numpy as np

from civiclake.llm.label_model import logistic

_BINS = 32
_L2_PENALTY = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. The root is node 1; node i has children 2i, 2i + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row of the feature matrix."""
        n_leaves = self.leaves.shape[1]
        values = np.ascontiguousarray(samples).ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        scores = np.zeros(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            nodes = np.ones(len(samples), np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    values.take(row_offsets + features.take(nodes))
                    > thresholds.take(nodes)
                )
            scores += leaves.take(nodes - n_leaves)
        return scores


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 6,
    learning_rate: float = 0.25,
    samples_per_tree: int = 25_000,
) -> BoostedTrees:
    """Fit histogram-based trees by Newton boosting on the logistic loss. Training is deterministic.

    Each tree uses about `samples_per_tree` rows, chosen by gradient-based sampling and weighted by the inverse of
    their sampling probability.
    """
    rng = np.random.default_rng(0)
    edges = np.stack([_bin_edges(column) for column in samples.T])
    bins = np.stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T, strict=True)
        ]
    ).astype("u1")
    scores = np.zeros(len(samples))
    trees = []
    for _ in range(n_trees):
        probs = logistic(scores)
        gradients = labels - probs
        hessians = probs * (1 - probs)
        importance = np.abs(gradients) + np.abs(gradients).mean()
        sampling_probs = np.minimum(1, importance * samples_per_tree / importance.sum())
        sampled_indices = np.flatnonzero(rng.random(len(samples)) < sampling_probs)
        grad_hess = (
            np.stack([gradients, hessians])[:, sampled_indices]
            / sampling_probs[sampled_indices]
        )
        features, split_bins, leaves = _grow_tree(
            bins[:, sampled_indices], grad_hess, depth
        )
        trees.append((features, edges[features, split_bins], learning_rate * leaves))
        scores += BoostedTrees(*(array[None] for array in trees[-1])).log_odds(samples)
    return BoostedTrees(*map(np.stack, zip(*trees, strict=True)))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges: distinct values at low cardinality, otherwise quantiles. The last edge is infinite."""
    edges = np.unique(values)
    if len(edges) >= _BINS:
        interior = values[(values > edges[0]) & (values < edges[-1])]
        edges = np.unique(
            np.append(edges[0], np.quantile(interior, np.linspace(0, 1, _BINS - 2)))
        )
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf).astype(
        values.dtype
    )


def _grow_tree(
    bins: np.ndarray, grad_hess: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level-wise. Returns the split features, split bins (last bin to go left) and leaf values."""
    features, split_bins = np.zeros((2, 2**depth), np.intp)
    row_indices = np.arange(bins.shape[1])
    nodes = np.zeros(len(row_indices), np.intp)
    for n_nodes in 2 ** np.arange(depth):
        histogram_indices = nodes * _BINS + bins
        histograms = np.array(
            [
                [
                    np.bincount(indices, weights, n_nodes * _BINS)
                    for indices in histogram_indices
                ]
                for weights in grad_hess
            ]
        )
        left = histograms.reshape(2, -1, n_nodes, _BINS).cumsum(axis=3)
        right = left[..., -1:] - left
        gains = left[0] ** 2 / (left[1] + _L2_PENALTY) + right[0] ** 2 / (
            right[1] + _L2_PENALTY
        )
        best_feature, best_bin = np.divmod(
            gains.swapaxes(0, 1).reshape(n_nodes, -1).argmax(axis=1), _BINS
        )
        features[n_nodes : 2 * n_nodes], split_bins[n_nodes : 2 * n_nodes] = (
            best_feature,
            best_bin,
        )
        nodes = 2 * nodes + (bins[best_feature[nodes], row_indices] > best_bin[nodes])
    gradient_sums, hessian_sums = (
        np.bincount(nodes, weights, 2**depth) for weights in grad_hess
    )
    return features, split_bins, gradient_sums / (hessian_sums + _L2_PENALTY)
