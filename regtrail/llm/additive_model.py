"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds of a row are a sum of table lookups: one table per feature and one per selected feature
pair, indexed by quantile bins. The tables are learned by cyclic gradient boosting of shallow trees,
one term at a time, so every table can be interpreted and plotted independently.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 256
# Number of adjacent bins per feature that are merged in a pairwise interaction table.
PAIR_COARSENING = 8
LEARNING_RATE = 0.1
# L2 regularisation added to each leaf's Hessian sum, which shrinks small leaves towards zero.
RIDGE = 1.0
TREE_DEPTH = 2

Term = tuple[int] | tuple[int, int]


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    bin_edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, features[:, f])
            for f, edges in enumerate(self.bin_edges)
        ]

    def shape(self, term: Term) -> tuple[int, ...]:
        return tuple(
            len(self.bin_edges[f]) // _coarsening_factor(term) + 1 for f in term
        )

    def cells(self, term: Term, bins: list[np.ndarray]) -> np.ndarray:
        """Return each row's index into the flattened lookup table for ``term``."""
        return np.ravel_multi_index(
            [bins[f] // _coarsening_factor(term) for f in term], self.shape(term)
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.ravel()[self.cells(term, bins)]
        return logistic(log_odds)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, cycles: int = 60, pairs: int = 6
) -> AdditiveModel:
    """Fit the main effects, then the top ``pairs`` interactions ranked by gain on the residuals.

    With no training rows, the model always predicts a probability of 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = AdditiveModel(
        intercept, [_compute_bin_edges(values) for values in features.T], {}
    )
    bins = model.bins(features)
    log_odds = np.full(len(labels), intercept)

    def build_histograms(term: Term, cells: np.ndarray) -> np.ndarray:
        """Sum the log loss's negative gradient and Hessian per cell, stacked on the first axis."""
        probs = logistic(log_odds)
        shape = model.shape(term)
        sums = (labels - probs, probs * (1 - probs))
        return np.stack(
            [np.bincount(cells, s, np.prod(shape)).reshape(shape) for s in sums]
        )

    def boost(terms: list[Term]) -> None:
        cells_by_term = {term: model.cells(term, bins) for term in terms}
        for _ in range(cycles):
            for term, cells in cells_by_term.items():
                sums = build_histograms(term, cells)
                tree = (
                    _fit_interval_tree(sums)
                    if len(term) == 1
                    else _fit_quadrant_tree(sums)[0]
                )
                model.tables[term] = model.tables.get(term, 0.0) + LEARNING_RATE * tree
                log_odds[:] += LEARNING_RATE * tree.ravel()[cells]

    def score_interaction(term: Term) -> float:
        return _fit_quadrant_tree(build_histograms(term, model.cells(term, bins)))[1]

    boost([(f,) for f in range(len(bins))])
    boost(
        sorted(combinations(range(len(bins)), 2), key=score_interaction, reverse=True)[
            :pairs
        ]
    )
    return model


def _coarsening_factor(term: Term) -> int:
    return PAIR_COARSENING if len(term) == 2 else 1


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return quantile bin edges, each the midpoint of two adjacent observed values."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_idx = np.unique(
        np.searchsorted(counts.cumsum(), np.arange(1, BINS) * len(values) / BINS)
    )
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + RIDGE)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_interval_tree(sums: np.ndarray, depth: int = TREE_DEPTH) -> np.ndarray:
    """Greedily fit a tree on one feature and return its prediction for each bin."""
    left = sums.cumsum(axis=1)
    total = left[:, -1:]
    split = int(np.argmax(_leaf_gain(left) + _leaf_gain(total - left))) + 1
    if not depth or split == sums.shape[1]:
        return np.full(sums.shape[1], _leaf_value(total))
    return np.concatenate(
        [_fit_interval_tree(child, depth - 1) for child in np.split(sums, [split], 1)]
    )


def _fit_quadrant_tree(sums: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the best tree with one split per feature of a pair; return its cell values and gain."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = (
        top_left,
        top - top_left,
        left - top_left,
        total - top - left + top_left,
    )
    gains = sum(map(_leaf_gain, quadrants))
    split_row, split_col = np.unravel_index(np.argmax(gains), gains.shape)
    values = np.array(
        [_leaf_value(quadrant[:, split_row, split_col]) for quadrant in quadrants]
    )
    rows, cols = np.indices(gains.shape)
    return values[2 * (rows > split_row) + (cols > split_col)], float(
        gains[split_row, split_col]
    )
