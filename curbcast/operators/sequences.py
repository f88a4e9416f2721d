"""Summaries of long ordered sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)


def summarize_sequences(
    df: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[str],
    state_col: str,
    value_col: str,
) -> DataFrame:
    """Return each group's `length`, number of `changes` in `state_col`, and the `first`, `last`, `least` and
    `greatest` of `value_col`. `order_cols` must be unique within a group, and `state_col` must not be null.

    Range partitioning splits the rows into evenly sized chunks regardless of group boundaries. Each chunk is
    aggregated independently and the partial results are merged, so a skewed group is spread across many tasks.
    """
    sort_key = struct(*order_cols)
    chunk_window = Window.partitionBy(*by, "_chunk").orderBy(*order_cols)
    chunk_summaries = (
        df.select(*by, *order_cols, state_col, value_col)
        .repartitionByRange(*by, *order_cols)
        .withColumn("_chunk", spark_partition_id())
        .withColumn("_changed", col(state_col) != lag(state_col).over(chunk_window))
        .groupBy(*by, "_chunk")
        .agg(
            count("*").alias("length"),
            count_if("_changed").alias("changes"),
            min_by(struct(state_col, value_col), sort_key).alias("head"),
            max_by(struct(state_col, value_col), sort_key).alias("tail"),
            F.min(value_col).alias("least"),
            F.max(value_col).alias("greatest"),
        )
    )
    previous_state = lag(f"tail.{state_col}").over(
        Window.partitionBy(*by).orderBy("_chunk")
    )
    return (
        chunk_summaries.withColumn(
            "_changed", col(f"head.{state_col}") != previous_state
        )
        .groupBy(*by)
        .agg(
            F.sum("length").alias("length"),
            (F.sum("changes") + count_if("_changed")).alias("changes"),
            min_by(f"head.{value_col}", "_chunk").alias("first"),
            max_by(f"tail.{value_col}", "_chunk").alias("last"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
        )
    )
