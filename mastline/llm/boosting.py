"""Gradient-boosted trees for binary classification, fitted on an in-memory sample and applied as a SQL expression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, expr, lit

_BINS = 64
_L2_PENALTY = 1.0


def fit_boosted_trees(
    feature_cols: Sequence[str],
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    learning_rate: float = 0.3,
) -> Column:
    """Fit trees to the logistic loss with Newton steps and return the probability predicted from `feature_cols`.

    Candidate splits are limited to each feature's quantiles. With no training examples, the probability is 0.5.
    """
    if not len(labels):
        return lit(0.5)
    bin_edges = [
        np.unique(np.quantile(column, np.arange(1, _BINS + 1) / _BINS, method="lower"))
        for column in features.T
    ]
    bin_edges = [
        np.union1d(edges, column.min()) for edges, column in zip(bin_edges, features.T)
    ]
    bins = np.stack(
        [edges.searchsorted(column) for edges, column in zip(bin_edges, features.T)]
    )
    prior_log_odds = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    margins = np.full(len(labels), prior_log_odds)

    def grow_tree(
        rows: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        remaining_depth: int,
    ) -> str:
        if remaining_depth and (
            split := _find_best_split(bins[:, rows], residuals[rows], hessians[rows])
        ):
            feature, split_bin = split
            is_left = bins[feature, rows] <= split_bin
            left_rows = rows[is_left]
            right_rows = rows[~is_left]
            threshold = (
                float(
                    features[left_rows, feature].max()
                    + features[right_rows, feature].min()
                )
                / 2
            )
            branches = ", ".join(
                grow_tree(child_rows, residuals, hessians, remaining_depth - 1)
                for child_rows in (left_rows, right_rows)
            )
            return f"if({feature_cols[feature]} <= {threshold!r}D, {branches})"
        leaf_value = float(
            learning_rate * residuals[rows].sum() / (hessians[rows].sum() + _L2_PENALTY)
        )
        margins[rows] += leaf_value
        return f"{leaf_value!r}D"

    margin_terms = [f"{prior_log_odds!r}D"]
    for _ in range(num_trees):
        probabilities = 1 / (1 + np.exp(-margins))
        margin_terms.append(
            grow_tree(
                np.arange(len(labels)),
                labels - probabilities,
                probabilities * (1 - probabilities),
                max_depth,
            )
        )
    return 1 / (
        1
        + exp(
            -expr(
                f"aggregate(array({', '.join(margin_terms)}), 0D, (margin, step) -> margin + step)"
            )
        )
    )


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[int, int] | None:
    """Return the feature and last left bin of the highest-gain split (the first on ties), or None if there is no gain."""

    def score_node(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _L2_PENALTY)

    left_residual, left_hessian = (
        np.stack(
            [np.bincount(feature_bins, weights, _BINS + 1) for feature_bins in bins]
        ).cumsum(axis=1)
        for weights in (residuals, hessians)
    )
    total_residual = left_residual[:, -1:]
    total_hessian = left_hessian[:, -1:]
    gains = score_node(left_residual, left_hessian) + score_node(
        total_residual - left_residual, total_hessian - left_hessian
    )
    gains -= score_node(total_residual, total_hessian)
    return np.unravel_index(gains.argmax(), gains.shape) if gains.max() > 1e-9 else None
