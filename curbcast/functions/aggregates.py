"""Aggregate expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import expr, try_divide


def weighted_mean(value: str, weight: str, window: WindowSpec | None = None) -> Column:
    """Return the mean of the SQL expression `value`, weighted by `weight`, over a group or window.

    Null values are ignored. The result is null if there are no non-null values.
    """
    sums = [
        expr(f"sum(({value}) * {weight})"),
        expr(f"sum(if(({value}) IS NULL, 0, {weight}))"),
    ]
    return try_divide(
        *[total if window is None else total.over(window) for total in sums]
    )


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [expr(f"sum(`{column}`) AS `{column}`") for column in columns]
