"""K-means that converges to a fixed point, leaves no cluster empty, and is independent of partitioning.

MLlib's implementation guarantees none of these. The vectors stay distributed; only the centres are collected.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, lit

_MAX_PASSES = 500

Centres = list[list[float]]


def _assign_clusters(df: DataFrame, centres: Centres) -> DataFrame:
    sq_distance = "aggregate(zip_with(vector, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, term) -> sum + term)"
    candidates = f"transform(_centres, (centre, index) -> struct(sqrt({sq_distance}) AS distance, index AS cluster))"
    return (
        df.withColumn(
            "_centres", from_json(lit(json.dumps(centres)), "array<array<double>>")
        )
        .selectExpr(*df.columns, f"array_min({candidates}) AS _nearest")
        .select(*df.columns, "_nearest.*")
    )


def _add_farthest_centres(
    df: DataFrame, centres: Centres, n_clusters: int, weight: str
) -> Centres:
    """Add centres by greatest weighted squared distance until there are `n_clusters` or no new vectors remain."""
    centres = list(centres)
    while len(centres) < n_clusters:
        distances_df = (
            _assign_clusters(df, centres)
            if centres
            else df.withColumn("distance", lit(1.0))
        )
        score = col(weight) * col("distance") ** 2
        farthest = (
            distances_df.filter("distance > 0")
            .orderBy(score.desc(), "vector")
            .select("vector")
            .first()
        )
        if farthest is None:
            break
        centres.append(farthest.vector)
    return centres


def _compute_centres(assigned_df: DataFrame) -> Centres:
    """Compute the centres of non-empty clusters. Summing as decimals makes the result independent of row order."""
    coordinates_df = (
        assigned_df.selectExpr("cluster", "posexplode(vector) AS (axis, value)")
        .groupBy("cluster", "axis")
        .agg(expr("double(sum(cast(value AS decimal(28, 18)))) / count(*) AS mean"))
    )
    centres: dict[int, list[float]] = {}
    for cluster, _, mean in sorted(coordinates_df.collect()):
        centres.setdefault(cluster, []).append(mean)
    return list(centres.values())


def k_means(df: DataFrame, n_clusters: int, weight: str) -> DataFrame:
    """Add `cluster` and the Euclidean `distance` to its centre, the unweighted mean of its members' `vector`.

    There are fewer than `n_clusters` clusters only if there are too few distinct vectors. `weight` only biases
    centre seeding towards higher-weight rows. `df` is scanned once per iteration and should be materialized.
    """
    centres = _add_farthest_centres(df, [], n_clusters, weight)
    for _ in range(_MAX_PASSES):
        assigned_df = _assign_clusters(df, centres)
        new_centres = _add_farthest_centres(
            df, _compute_centres(assigned_df), len(centres), weight
        )
        if new_centres == centres:
            return assigned_df
        centres = new_centres
    raise RuntimeError(f"k-means did not settle within {_MAX_PASSES} passes")
