"""Exact quantiles, interpolated linearly at position p * (n - 1) of a group's sorted values."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, floor, lit, log, signum

from curbcast.operators.combine import join_null_safe
from curbcast.sources.scratch import materialize_lookup, materialize

# The logarithm of the smallest positive 64-bit float is just above -745.
_LOG_OFFSET = 745
_CELLS_PER_E_FOLD = 4096


def magnitude_cell(value: Column, cells_per_e_fold: int) -> Column:
    """Bucket `value` into log-scale cells of equal relative width, numbered in increasing order."""
    magnitude = coalesce(log(F.abs(value)) + _LOG_OFFSET, lit(0.0))
    return floor(signum(value) * magnitude * cells_per_e_fold)


def _interpolation_sql(lower: str, upper: str, pos: str) -> str:
    return f"({lower} + ({upper} - {lower}) * ({pos} - floor({pos})))"


def sorted_list_quantile(values: str, share: float) -> str:
    """Return SQL for the quantile at probability `share` of a sorted array column; null for an empty array."""
    pos = f"({share}D * (size({values}) - 1))"
    return _interpolation_sql(
        f"get({values}, int(floor({pos})))", f"get({values}, int(ceil({pos})))", pos
    )


def pooled_quantiles(
    df: DataFrame,
    batch_col: str,
    groups_col: str,
    probabilities: Mapping[str, Sequence[float | None]],
) -> DataFrame:
    """Compute quantiles for groups that pool shared arrays, without shuffling a copy of each array per group.

    Each key of `probabilities` names an array column of `df`. `groups_col` lists the groups a row contributes to,
    once per occurrence. All rows of a group must have the same `batch_col`, and a batch must fit in one task.

    Returns one row per group (`owner`) and column (`name`), with the count `n` and the `quantiles` at that column's
    probabilities. A quantile is null if its probability is None or there are no values.
    """

    def compute_quantile(values: np.ndarray, share: float | None) -> float | None:
        if share is None or not len(values):
            return None
        pos = share * (len(values) - 1)
        lower = values.item(math.floor(pos))
        upper = values.item(math.ceil(pos))
        return lower + (upper - lower) * (pos - math.floor(pos))

    def summarize_batch(table: pa.Table) -> pa.Table:
        indices_by_group, records = defaultdict(list), []
        for row_index, groups in enumerate(table[groups_col].to_pylist()):
            for group in groups:
                indices_by_group[group].append(row_index)
        for name, column_probabilities in probabilities.items():
            arrays = [array.values.drop_null().to_numpy() for array in table[name]]
            for group, row_indices in indices_by_group.items():
                values = np.sort(
                    np.concatenate([arrays[row_index] for row_index in row_indices])
                )
                quantiles = [
                    compute_quantile(values, probability)
                    for probability in column_probabilities
                ]
                records.append(
                    {
                        "owner": group,
                        "name": name,
                        "n": len(values),
                        "quantiles": quantiles,
                    }
                )
        types = {
            "name": pa.string(),
            "n": pa.int64(),
            "quantiles": pa.list_(pa.float64()),
        }
        return pa.Table.from_pylist(
            records, pa.schema({"owner": table[groups_col].type.value_type, **types})
        )

    group_type = df.schema[groups_col].dataType.elementType.simpleString()
    batches = df.select(batch_col, groups_col, *probabilities).groupBy(batch_col)
    return batches.applyInArrow(
        summarize_batch,
        f"owner {group_type}, name string, n bigint, quantiles array<double>",
    )


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group that has non-null values, with their count `n` and a column per named quantile.

    Spark's `percentile` holds a group's distinct values in the memory of one task. This instead builds a
    fine-grained histogram, uses cumulative counts to find the cells containing the quantile positions, and
    shuffles only those. Groups can be of any size, and the input is scanned once.
    """
    values_df = materialize(
        df.filter(col(value_col).isNotNull())
        .select(*by, col(value_col).cast("double").alias("_value"))
        .withColumn("_cell", magnitude_cell(col("_value"), _CELLS_PER_E_FOLD)),
        "quantile-values",
    )
    positions = {
        name: f"({probability}D * (n - 1))" for name, probability in quantiles.items()
    }

    group_window = Window.partitionBy(*by)
    cell_conditions = [
        f"(_start <= ceil({pos}) AND floor({pos}) < _start + _size)"
        for pos in positions.values()
    ]
    target_cells = (
        values_df.groupBy(*by, "_cell")
        .agg(count("*").alias("_size"))
        .withColumn(
            "_start", F.sum("_size").over(group_window.orderBy("_cell")) - col("_size")
        )
        .withColumn("n", F.sum("_size").over(group_window))
        .filter(" OR ".join(cell_conditions))
    )

    cell_window = Window.partitionBy(*by, "_cell").orderBy("_value")
    ranked_df = (
        join_null_safe(
            values_df,
            materialize_lookup(target_cells, "quantile-cells"),
            [*by, "_cell"],
        )
        .groupBy(*by, "n", "_cell", "_start", "_value")
        .agg(count("*").alias("_copies"))
        .withColumn("_end", col("_start") + F.sum("_copies").over(cell_window))
    )

    def interpolate_at(pos: str) -> Column:
        lower = f"min(if(_end > floor({pos}), _value, NULL))"
        upper = f"min(if(_end > ceil({pos}), _value, NULL))"
        return expr(_interpolation_sql(lower, upper, pos))

    return ranked_df.groupBy(*by, "n").agg(
        *[interpolate_at(pos).alias(name) for name, pos in positions.items()]
    )
