"""Ridge regression fitted with a single aggregation and applied as a plain column expression."""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit, when


def fit_linear(
    examples: DataFrame, features: Sequence[str], label: str, penalty: float = 1e-3
) -> Column:
    """Fit a ridge regression on examples with no missing values and return the prediction expression.

    The prediction is 0 if there are no examples or their moments overflow. Spark computes the means and covariances
    in a single pass, leaving one normal equation per feature. The L2 penalty is scaled by each feature's variance,
    and constant features get zero weight.
    """
    column_names = [*features, label]
    pairs = itertools.combinations_with_replacement(column_names, 2)
    moments = examples.agg(
        F.count("*"),
        array(*map(avg, column_names)),
        array(*itertools.starmap(covar_pop, pairs)),
    )
    count, means, upper_triangle = moments.first()
    if not count or not np.isfinite(upper_triangle).all():
        return lit(0.0)

    covariances = np.zeros((len(column_names), len(column_names)))
    row_indices, col_indices = np.triu_indices(len(column_names))
    covariances[row_indices, col_indices] = covariances[col_indices, row_indices] = (
        upper_triangle
    )
    cov_xx = covariances[:-1, :-1]
    cov_xy = covariances[:-1, -1]
    weights, *_ = np.linalg.lstsq(
        cov_xx + penalty * np.diag(cov_xx.diagonal()), cov_xy, rcond=None
    )
    intercept = float(means[-1] - weights @ means[:-1])
    return sum(
        (
            col(name) * float(weight)
            for name, weight in zip(features, weights, strict=True)
        ),
        lit(intercept),
    )


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to [low, high] to limit the influence of outliers on a model. Nulls are preserved."""
    return when(value < low, low).when(value > high, high).otherwise(value)
