"""A multiplicative model for generally positive targets: a global mean times one factor per term."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from curbcast.functions.aggregates import weighted_mean
from curbcast.sources.scratch import materialize

# Significance threshold: a term's between-key variation must exceed noise by this many standard deviations.
_EVIDENCE = 2


@dataclass
class FactorModel:
    """The global mean of each target, plus the key columns and factor lookup table of each term."""

    means: dict[str, float | None]
    terms: list[tuple[list[str], DataFrame]] = field(default_factory=list)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `fitted_<target>` for each target. Unseen keys default to a factor of 1."""
        df = df.withColumns(
            {
                f"fitted_{name}": lit(mean).cast("double")
                for name, mean in self.means.items()
            }
        )
        for keys, factors_df in self.terms:
            targets = [
                name for name in self.means if f"factor_{name}" in factors_df.columns
            ]
            scaled = {
                f"fitted_{name}": F.expr(f"fitted_{name} * coalesce(factor_{name}, 1)")
                for name in targets
            }
            df = (
                df.join(factors_df, keys, "left")
                .withColumns(scaled)
                .select(*df.columns)
            )
        return df


def _key_sums(target: str, weight: str) -> list[Column]:
    """Build per-key aggregates: observed and fitted totals, and sums of products for estimating variance."""
    observed = target
    fitted = f"if({target} IS NULL, NULL, fitted_{target})"
    totals = {"o": observed, "f": fitted}
    products = {
        "oo": f"pow({observed}, 2)",
        "of": f"{observed} * {fitted}",
        "ff": f"pow({fitted}, 2)",
    }
    return [
        F.expr(f"sum({expr} * {weight}) AS {name}_{target}")
        for name, expr in (totals | products).items()
    ]


def _shrinkage_sql(target: str) -> str:
    """Return SQL for the ratio of within-key to between-key variance; null if the term is not significant."""
    o, f, oo, of, ff = (f"{name}_{target}" for name in ("o", "f", "oo", "of", "ff"))
    ratio = f"try_divide({o}, {f})"
    within = f"try_divide(sum({oo} - 2 * {ratio} * {of} + pow({ratio}, 2) * {ff}), sum({f} - try_divide({ff}, {f})))"
    excess = f"(sum(try_divide(pow({o} - {f}, 2), {f})) - count({ratio}) * {within})"
    threshold = f"{_EVIDENCE} * sqrt(2 * count({ratio})) * abs({within})"
    return (
        f"if({excess} > {threshold}, greatest({within}, 0) * sum({f}) / {excess}, NULL)"
    )


def fit_factors(
    df: DataFrame,
    targets: Sequence[str],
    terms: Sequence[Sequence[str]],
    weight: str = "1",
) -> FactorModel:
    """Fit the terms sequentially, each to the variation left unexplained by earlier terms.

    A factor is a key's observed total divided by its fitted total, with a shrinkage constant added to both to
    keep sparse keys near 1. The constant is estimated from the data, as in Bühlmann-Straub credibility, and
    insignificant terms are dropped. Each term costs one partial aggregation of `df`, which should be
    materialized. `weight` is a SQL expression for the fraction of an observation that each row represents.
    """
    global_means = df.agg(
        *[weighted_mean(name, weight).alias(name) for name in targets]
    ).first()
    model = FactorModel(global_means.asDict())
    for keys in terms:
        aggregates = [column for name in targets for column in _key_sums(name, weight)]
        sums_df = materialize(
            model.predict(df).groupBy(*keys).agg(*aggregates), "factors"
        )
        shrinkage_by_target = dict(
            zip(targets, sums_df.selectExpr(*map(_shrinkage_sql, targets)).first())
        )
        factor_exprs = [
            f"try_divide(o_{name} + {shrinkage}D, f_{name} + {shrinkage}D) AS factor_{name}"
            for name, shrinkage in shrinkage_by_target.items()
            if shrinkage is not None
        ]
        if factor_exprs:
            model.terms.append((list(keys), sums_df.selectExpr(*keys, *factor_exprs)))
    return model
