"""Grouped least-squares regression, computed in a single pass with partial aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# A feature is treated as collinear when its pivot is at most this fraction of its original diagonal entry.
_COLLINEAR = 1e-12


def fit_linear(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    target: str,
    weight: str = "1D",
    penalty: float = 0.0,
) -> DataFrame:
    """Fit a linear model per group, returning its total weight `n` and its `coefficients`, intercept first.

    `features`, `target` and `weight` are SQL expressions that must not be null. The fit minimises the
    weighted squared errors plus `penalty` times the squared coefficients (ridge), excluding the intercept.
    `coefficients` is null if there is no unique solution.

    Rows are reduced to their sums of products before the shuffle, so group size doesn't matter. The
    normal equations are then solved by Gauss-Jordan elimination, with one projection per coefficient.
    """
    terms = ["1D", *[f"double({term})" for term in (*features, target)]]
    n_coefs = len(features) + 1
    products = [
        expr(
            f"sum({terms[i]} * {terms[j]} * {weight}) + {penalty if i == j > 0 else 0}D AS s_{i}_{j}"
        )
        for i in range(n_coefs)
        for j in range(i, n_coefs + 1)
    ]
    system = df.groupBy(*by).agg(expr(f"sum({weight}) AS n"), *products)

    # a_<i>_<j> is row i, column j of the augmented matrix; the last column is the right-hand side.
    entries = [
        f"s_{min(i, j)}_{max(i, j)} AS a_{i}_{j}"
        for i in range(n_coefs)
        for j in range(n_coefs + 1)
    ]
    passthrough_cols = [*by, "n", *[f"s_{i}_{i}" for i in range(n_coefs)]]
    system = system.selectExpr(*passthrough_cols, *entries)
    for pivot in range(n_coefs):
        divisor = f"if(a_{pivot}_{pivot} > s_{pivot}_{pivot} * {_COLLINEAR}D, a_{pivot}_{pivot}, NULL)"
        entries = []
        for j in range(pivot + 1, n_coefs + 1):
            scaled = f"(a_{pivot}_{j} / {divisor})"
            entries += [
                f"a_{i}_{j} - a_{i}_{pivot} * {scaled} AS a_{i}_{j}"
                for i in range(n_coefs)
                if i != pivot
            ]
            entries.append(f"{scaled} AS a_{pivot}_{j}")
        system = system.selectExpr(*passthrough_cols, *entries)

    solution = [f"a_{i}_{n_coefs}" for i in range(n_coefs)]
    return system.selectExpr(
        *by,
        "n",
        f"if({solution[0]} IS NULL, NULL, array({', '.join(solution)})) AS coefficients",
    )


def predict_linear(
    features: Sequence[str], coefficients: str = "coefficients"
) -> Column:
    """Return a column that evaluates a model from `fit_linear` on each row's features."""
    terms = [
        f"{coefficients}[{index}] * ({feature})"
        for index, feature in enumerate(features, start=1)
    ]
    return expr(" + ".join([f"{coefficients}[0]", *terms]))
