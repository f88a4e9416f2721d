"""Helpers for unioning, joining, replicating and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from curbcast.session import get_fixed_partition_count


def union_tables(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables by column name, storing each table's name in `label_col`. Missing columns are null."""
    labelled_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `left.join(right, keys, how)`, except that null keys match each other."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    joined_df = left.join(right.withColumnsRenamed(key_aliases), condition, how)
    if how in ("right", "full"):
        joined_df = joined_df.withColumns(
            {key: coalesce(key, alias) for key, alias in key_aliases.items()}
        )
    return joined_df.drop(*key_aliases.values())


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times and drop that column. Counts must be positive."""
    return df.selectExpr("*", f"explode(sequence(1, `{count_col}`)) AS _copy").drop(
        "_copy", count_col
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key across all cores before a compute-intensive stage.

    Adaptive query execution sizes partitions by bytes, and would coalesce such a stage into too few tasks.
    """
    return df.repartition(get_fixed_partition_count(df.sparkSession), *keys)
