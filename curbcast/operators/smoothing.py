"""NumPy smoothers applied to small groups in parallel with `applyInPandas`.

A group is always an aggregate of bounded size: one map's areas, or one area's buckets.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from curbcast.operators.combine import repartition_across_cores

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOLERANCE = 1e-13

# Prevents the kernel from underflowing to zero, so the nearest cells contribute at any distance.
_MAX_EXPONENT = 150.0


def _build_output_schema(
    df: DataFrame, columns: Sequence[str], **extra_cols: str
) -> StructType:
    return df.select(
        *columns,
        *[lit(None).cast(dtype).alias(name) for name, dtype in extra_cols.items()],
    ).schema


def _solve_laplacian_system(
    weight: np.ndarray, value: np.ndarray, node: np.ndarray, neighbour: np.ndarray
) -> np.ndarray:
    """Solve (diag(weight) + L) x = weight * value by preconditioned conjugate gradients.

    L is the graph Laplacian, represented by the edge list (`node`, `neighbour`).
    """

    def sum_neighbours(values: np.ndarray) -> np.ndarray:
        return np.bincount(node, weights=values[neighbour], minlength=len(weight))

    reachable = weight > 0
    while not np.array_equal(
        reachable, expanded := reachable | (sum_neighbours(reachable) > 0)
    ):
        reachable = expanded

    diagonal = np.where(reachable, weight + sum_neighbours(np.ones(len(weight))), 1.0)
    solution = np.zeros(len(weight))
    residual = np.where(weight > 0, weight * value, 0.0)
    abs_tolerance = _TOLERANCE * np.linalg.norm(residual)
    direction = residual / diagonal
    rho = residual @ direction
    while np.linalg.norm(residual) > abs_tolerance:
        matvec = diagonal * direction - sum_neighbours(direction)
        step_size = rho / (direction @ matvec)
        solution += step_size * direction
        residual = residual - step_size * matvec
        rho, previous_rho = residual @ (residual / diagonal), rho
        direction = residual / diagonal + rho / previous_rho * direction
    return np.where(reachable, solution, np.nan)


def smooth_over_graph(nodes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `smoothed`: the weighted mean of each node's value and its neighbours' smoothed values, solved jointly.

    Each group is one graph, with a row per `node` holding its `neighbours` array, its `value` and that value's
    `weight`. Each neighbour has weight 1. Nodes with no path to a positive-weight node get null.
    """

    def smooth_group(graph: pd.DataFrame) -> pd.DataFrame:
        node = np.repeat(np.arange(len(graph)), graph["neighbours"].map(len))
        neighbour = pd.Index(graph["node"]).get_indexer(
            np.concatenate(graph["neighbours"].to_list())
        )
        weight = graph["weight"].to_numpy(float)
        value = graph["value"].to_numpy(float)
        known = graph["value"][weight > 0]
        return graph.assign(
            smoothed=_solve_laplacian_system(weight, value, node, neighbour).clip(
                known.min(), known.max()
            )
        )

    return nodes.groupBy(*by).applyInPandas(
        smooth_group, _build_output_schema(nodes, nodes.columns, smoothed="double")
    )


class Axis(NamedTuple):
    """A grid dimension. With a `period`, distances wrap around. Nulls are at distance 1 from every value."""

    column: str
    period: float | None = None


def _kernel_means(
    cells: pd.DataFrame, query_mask: np.ndarray, axes: Sequence[Axis], weights: Sequence
) -> np.ndarray:
    """Compute kernel means for the cells in `query_mask`, with one row per combination of per-axis `weights`.

    The kernel is separable, so the grid is reduced one axis at a time, and combinations with a common
    prefix of weights share intermediate results.
    """
    levels, positions = zip(
        *[np.unique(cells[axis.column], return_inverse=True) for axis in axes]
    )
    grid = np.zeros((*map(len, levels), 2))
    np.add.at(grid, positions, cells[["total", "count"]].to_numpy(float))

    # Each iteration reduces the grid's leading axis for every query row and appends an axis of candidate weights.
    sums = grid.reshape(1, -1)
    for axis, level, position, candidates in zip(axes, levels, positions, weights):
        distance = np.nan_to_num(
            np.abs(level[position[query_mask], None] - level), nan=1
        )
        if axis.period:
            distance = np.minimum(distance, axis.period - distance)
        exponent = distance[:, None, :] * np.reshape(candidates, (-1, 1))
        sums = np.exp(-np.minimum(exponent, _MAX_EXPONENT)) @ sums.reshape(
            len(sums), len(level), -1
        )
        sums = sums.swapaxes(1, 2)
    total, count = sums.reshape(len(sums), 2, -1).swapaxes(0, 1)
    return (total / count).T


def kernel_errors(
    cells: DataFrame,
    by: Sequence[str],
    axes: Sequence[Axis],
    candidates: Sequence[float],
) -> DataFrame:
    """Compute the `squared_error` of kernel means per group and combination of axis `weights` from `candidates`.

    A cell's prediction is the mean of the group's training values (`total` over `count`), with each cell weighted
    by exp(-sum of weight times distance along each axis). It is scored against test values aggregated as
    `test_count`, `test_total` and `test_squares`. Groups lacking training or test data produce no rows.
    """
    combinations = [
        list(map(float, weights))
        for weights in itertools.product(candidates, repeat=len(axes))
    ]
    schema = _build_output_schema(
        cells, by, weights="array<double>", test_count="double", squared_error="double"
    )

    def evaluate_group(group: pd.DataFrame) -> pd.DataFrame:
        test_mask = group["test_count"].to_numpy() > 0
        if not test_mask.any() or not group["count"].any():
            return pd.DataFrame()
        means = _kernel_means(group, test_mask, axes, [candidates] * len(axes))
        count, total, squares = (
            group.loc[test_mask, ["test_count", "test_total", "test_squares"]]
            .to_numpy(float)
            .T
        )
        errors = (
            (squares - 2 * means * total + means**2 * count).sum(axis=1).clip(min=0)
        )
        keys = {key: group[key].iloc[0] for key in by}
        return pd.DataFrame(
            {
                **keys,
                "weights": combinations,
                "test_count": count.sum(),
                "squared_error": errors,
            }
        )

    return (
        repartition_across_cores(cells, *by)
        .groupBy(*by)
        .applyInPandas(evaluate_group, schema)
    )


def kernel_predictions(
    cells: DataFrame, by: Sequence[str], axes: Sequence[Axis]
) -> DataFrame:
    """Return the rows with a `count` of 0, adding the kernel mean at their coordinates as `predicted`.

    Uses the same kernel as `kernel_errors`, with axis weights from the group's `weights` column.
    """

    def predict_group(group: pd.DataFrame) -> pd.DataFrame:
        query_mask = group["count"].to_numpy() == 0
        if query_mask.all() or not query_mask.any():
            return pd.DataFrame()
        weights = [[weight] for weight in group["weights"].iloc[0]]
        return group[query_mask].assign(
            predicted=_kernel_means(group, query_mask, axes, weights)[0]
        )

    return cells.groupBy(*by).applyInPandas(
        predict_group, _build_output_schema(cells, cells.columns, predicted="double")
    )
