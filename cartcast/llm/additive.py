"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

The log-odds are a sum of terms, each a lookup table over the bins of one or two features. The tables are learned
by cyclic boosting: terms are updated round-robin with a shallow tree fitted to the residuals and scaled by the
learning rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Feature indices of a main effect or pairwise interaction.
Term = tuple[int, ...]

# L2 regularisation added to each leaf's Hessian sum, shrinking leaves with few rows towards zero.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model. ``edges[f]`` holds feature ``f``'s bin edges; boundary values go to the lower bin."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin indices for an array of shape (num_features, num_documents)."""
        return np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features)
            ]
        )

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return each term's contribution to the log-odds of each document."""
        bin_indices = self.bins(features)
        return np.array(
            [
                table[tuple(bin_indices[list(term)])]
                for term, table in self.tables.items()
            ]
        )


@dataclass(frozen=True)
class CyclicBoosting:
    """Fits all main effects first, then the top ``pairs`` interactions ranked by gain on the residuals."""

    bins: int = 32
    cycles: int = 100
    learning_rate: float = 0.05
    pairs: int = 8

    def fit(self, features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit the model. With no training rows, it predicts a probability of 0.5."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        model = AdditiveModel(
            [_edges(values, self.bins) for values in features], intercept, {}
        )
        bin_indices = model.bins(features)
        margins = np.full(len(labels), intercept)

        def get_cell_indices(term: Term) -> tuple[np.ndarray, tuple[int, ...]]:
            shape = tuple(len(model.edges[feature]) + 1 for feature in term)
            return np.ravel_multi_index(bin_indices[list(term)], shape), shape

        def build_histograms(
            cell_indices: np.ndarray, shape: tuple[int, ...]
        ) -> list[np.ndarray]:
            probabilities = logistic(margins)
            residuals = labels - probabilities
            hessians = probabilities * (1 - probabilities)
            return [
                np.bincount(cell_indices, values, np.prod(shape)).reshape(shape)
                for values in (residuals, hessians)
            ]

        def boost(terms: Sequence[Term]) -> None:
            layouts = {term: get_cell_indices(term) for term in terms}
            for _ in range(self.cycles):
                for term, (cell_indices, shape) in layouts.items():
                    histograms = build_histograms(cell_indices, shape)
                    step = self.learning_rate * (
                        _fit_main_effect_tree(*histograms, 2)
                        if len(term) == 1
                        else _fit_interaction_tree(*histograms)[1]
                    )
                    model.tables[term] = model.tables.get(term, 0.0) + step
                    np.add(margins, step.ravel()[cell_indices], out=margins)

        boost([(feature,) for feature in range(len(features))])
        gains = {
            pair: _fit_interaction_tree(*build_histograms(*get_cell_indices(pair)))[0]
            for pair in combinations(range(len(features)), 2)
        }
        boost(sorted(gains, key=gains.get, reverse=True)[: self.pairs])
        return model


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values, at evenly spaced quantiles and in the widest gaps."""
    unique_values, counts = np.unique(values, return_counts=True)
    if len(unique_values) < 2:
        return np.empty(0)
    quantile_indices = np.searchsorted(
        np.cumsum(counts), len(values) * np.arange(1, num_bins) / num_bins
    )
    gap_indices = np.argsort(-np.diff(unique_values), kind="stable")[: num_bins // 4]
    split_indices = np.unique(
        np.concatenate([quantile_indices, gap_indices]).clip(max=len(unique_values) - 2)
    )
    return (unique_values[split_indices] + unique_values[split_indices + 1]) / 2


def _compute_split_gains(residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    """Return the loss reduction from splitting after each bin on the last axis. The last entry means no split."""
    left_residuals = residuals.cumsum(axis=-1)
    left_hessians = hessians.cumsum(axis=-1)
    return left_residuals**2 / (left_hessians + _L2_PENALTY) + (
        left_residuals[..., -1:] - left_residuals
    ) ** 2 / (left_hessians[..., -1:] - left_hessians + _L2_PENALTY)


def _fit_main_effect_tree(
    residuals: np.ndarray, hessians: np.ndarray, max_depth: int
) -> np.ndarray:
    """Fit a greedy tree on one feature and return its value per bin. Each leaf value is a Newton step."""
    split_idx = (
        _compute_split_gains(residuals, hessians).argmax() + 1
        if max_depth
        else len(residuals)
    )
    if split_idx == len(residuals):
        return np.full(len(residuals), residuals.sum() / (hessians.sum() + _L2_PENALTY))
    return np.concatenate(
        [
            _fit_main_effect_tree(residuals[child], hessians[child], max_depth - 1)
            for child in np.s_[:split_idx, split_idx:]
        ]
    )


def _fit_interaction_tree(
    residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the gain and cell values of the best tree that splits on one feature, then each child on the other."""

    def split_rows_first(
        residuals: np.ndarray, hessians: np.ndarray
    ) -> tuple[float, np.ndarray]:
        left_sums = residuals.cumsum(axis=0), hessians.cumsum(axis=0)
        child_sums = left_sums, tuple(sums[-1] - sums for sums in left_sums)
        gains = sum(_compute_split_gains(*child).max(axis=1) for child in child_sums)
        split_idx = gains.argmax()
        left_values, right_values = (
            _fit_main_effect_tree(child[0][split_idx], child[1][split_idx], 1)
            for child in child_sums
        )
        return gains[split_idx], np.where(
            np.arange(len(gains))[:, None] <= split_idx, left_values, right_values
        )

    (gain, values), (transposed_gain, transposed_values) = split_rows_first(
        residuals, hessians
    ), split_rows_first(residuals.T, hessians.T)
    return (
        (gain, values)
        if gain >= transposed_gain
        else (transposed_gain, transposed_values.T)
    )
