"""Grouped ordinary least squares (OLS) regression."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    try_divide,
    when,
)

# Variance below this is floating-point noise, so the variable is treated as constant.
_CONSTANT_TOLERANCE = 1e-20
# A feature is collinear if the others leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_per_group(
    df: DataFrame, by: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Fit an OLS regression of `target` on `features` per group. Neither may contain nulls.

    MLlib fits one model per job, and a grouped UDF would pull a whole group into one task. OLS
    only needs the covariance matrix, which can be computed with built-in aggregates and solved by
    elimination using column expressions on one row per group.

    Returns:
        The `by` columns, `observations`, `intercept`, a coefficient column named after each
        feature, and `r_squared`. The fit is null if it is not unique or the target is constant.
    """
    variables = [*features, target]
    index_pairs = list(combinations_with_replacement(range(len(variables)), 2))
    target_idx = len(features)
    matrix = df.groupBy(*by).agg(
        count("*").alias("observations"),
        *(avg(name).alias(f"mean_{i}") for i, name in enumerate(variables)),
        *(
            covar_pop(name, name).alias(f"variance_{i}")
            for i, name in enumerate(variables)
        ),
        *(
            covar_pop(variables[i], variables[j]).alias(f"cell_{i}_{j}")
            for i, j in index_pairs
        ),
    )
    for pivot in range(target_idx):
        matrix = matrix.withColumns(_sweep(index_pairs, pivot))

    target_varies = col(f"variance_{target_idx}") > _CONSTANT_TOLERANCE
    coefficients = {name: _cell(i, target_idx) for i, name in enumerate(features)}
    fit = {
        "intercept": col(f"mean_{target_idx}")
        - sum(coef * col(f"mean_{i}") for i, coef in enumerate(coefficients.values())),
        **coefficients,
        "r_squared": 1
        - try_divide(_cell(target_idx, target_idx), f"variance_{target_idx}"),
    }
    result_cols = [
        when(target_varies, value).alias(name) for name, value in fit.items()
    ]
    return matrix.select(*by, "observations", *result_cols)


def _cell(i: int, j: int) -> Column:
    return col(f"cell_{min(i, j)}_{max(i, j)}")


def _sweep(index_pairs: Sequence[tuple[int, int]], k: int) -> dict[str, Column]:
    """Apply one step of the sweep operator (Goodnight, 1979). A near-zero pivot nulls every cell.

    Once all features are swept, the target's column holds their coefficients and its diagonal
    cell holds the residual variance.
    """
    tol = greatest(
        col(f"variance_{k}") * _COLLINEARITY_TOLERANCE, lit(_CONSTANT_TOLERANCE)
    )
    pivot = when(_cell(k, k) > tol, _cell(k, k))

    def sweep_cell(i: int, j: int) -> Column:
        if i == j == k:
            return -1 / pivot
        if k in (i, j):
            return _cell(i, j) / pivot
        return _cell(i, j) - _cell(i, k) * _cell(k, j) / pivot

    return {f"cell_{i}_{j}": sweep_cell(i, j) for i, j in index_pairs}
