"""A generalised additive classifier with pairwise interactions, fitted by cyclic boosting.

The log-odds are a sum of lookup tables: one per feature, and one for each of a few feature pairs.
See Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to each leaf's Hessian sum to shrink the updates of leaves with few samples.
L2_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            edges.searchsorted(samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: Sequence[Term]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return _logistic(log_odds)


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Each pass adds one shallow tree to every term in turn."""

    passes: int = 80
    learning_rate: float = 0.1
    bins: int = 128
    pairs: int = 4
    pair_passes: int = 40
    pair_bins: int = 16


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return midpoints between adjacent values at evenly spaced quantiles and the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    quantiles = counts.cumsum().searchsorted(
        np.arange(1, num_bins) * len(values) / num_bins
    )
    gaps = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 8]
    lower_indices = np.union1d(quantiles[quantiles < len(distinct) - 1], gaps)
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _init_term(features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(feature_edges) + 1 for feature_edges in term_edges]),
    )


def _build_gradient_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the log loss's negative gradient and its Hessian per cell, stacked on the last axis."""
    probabilities = _logistic(log_odds)
    derivatives = labels - probabilities, probabilities * (1 - probabilities)
    sums = [
        np.bincount(cells, derivative, term.table.size) for derivative in derivatives
    ]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _gain(histogram: np.ndarray) -> np.ndarray:
    return histogram[..., 0] ** 2 / (histogram[..., 1] + L2_PENALTY)


def _newton_step(histogram: np.ndarray) -> float:
    negative_gradient, hessian = histogram.reshape(-1, 2).sum(axis=0)
    return negative_gradient / (hessian + L2_PENALTY)


def _compute_split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain of a split after each bin of the last feature (last bin: no split)."""
    left_sums = histogram.cumsum(axis=-2)
    return _gain(left_sums) + _gain(left_sums[..., -1:, :] - left_sums)


def _fit_univariate_tree(histogram: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree on one feature and return the update for each bin."""
    split = (
        int(_compute_split_gains(histogram).argmax()) + 1 if depth else len(histogram)
    )
    if split == len(histogram):
        return np.full(len(histogram), _newton_step(histogram))
    return np.concatenate(
        [
            _fit_univariate_tree(side, depth - 1)
            for side in (histogram[:split], histogram[split:])
        ]
    )


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and updates of the best tree that splits on one feature, then the other."""
    trees = []
    for axes in ((0, 1), (1, 0)):
        transposed = histogram.transpose(*axes, 2)
        left_sums = transposed.cumsum(axis=0)
        left_gains = _compute_split_gains(left_sums)
        right_gains = _compute_split_gains(left_sums[-1] - left_sums)
        gains = left_gains.max(axis=1) + right_gains.max(axis=1)
        row = int(gains.argmax())
        updates = np.zeros(transposed.shape[:2])
        for side, side_gains in (
            (slice(row + 1), left_gains),
            (slice(row + 1, None), right_gains),
        ):
            column = int(side_gains[row].argmax()) + 1
            for leaf in ((side, slice(column)), (side, slice(column, None))):
                updates[leaf] = _newton_step(transposed[leaf])
        trees.append((float(gains[row]), updates.transpose(axes)))
    return max(trees, key=lambda tree: tree[0])


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to samples with finite features and labels of 0 or 1.

    Main effects are boosted first. Feature pairs are then ranked by the gain of one tree on the
    residuals, and the top pairs are boosted too. With no samples, every probability is 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(samples):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(samples), intercept)

    def boost(terms: Sequence[Term], passes: int) -> None:
        term_cells = [(term, term.cells(samples)) for term in terms]
        for term, cells in term_cells * passes:
            histogram = _build_gradient_histogram(term, cells, labels, log_odds)
            tree = (
                _fit_univariate_tree(histogram)
                if len(term.features) == 1
                else _fit_interaction_tree(histogram)[1]
            )
            term.table[...] += config.learning_rate * tree
            log_odds[...] += config.learning_rate * tree.take(cells)

    def score_interaction(term: Term) -> float:
        return _fit_interaction_tree(
            _build_gradient_histogram(term, term.cells(samples), labels, log_odds)
        )[0]

    features = range(samples.shape[1])
    fine_edges = [_compute_bin_edges(values, config.bins) for values in samples.T]
    main_effects = [_init_term((feature,), fine_edges) for feature in features]
    boost(main_effects, config.passes)

    coarse_edges = [
        _compute_bin_edges(values, config.pair_bins) for values in samples.T
    ]
    candidates = [_init_term(pair, coarse_edges) for pair in combinations(features, 2)]
    interactions = sorted(candidates, key=score_interaction, reverse=True)[
        : config.pairs
    ]
    boost(interactions, config.pair_passes)
    return AdditiveModel(intercept, main_effects + interactions)
