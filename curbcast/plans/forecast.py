"""Predict each forecast point from the most similar history bucket.

A point's candidates are the buckets within its response's weekday and temperature limits. The point is matched
to the candidate with the nearest similarity key, with no maximum distance. Responses share few distinct limits,
so candidates are computed once per set of limits. That work is bounded by the size of the history and does
not grow with the archive; the points then need a single equi-join.

Points and history are each read more than once, so both should be materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    length,
    monotonically_increasing_id,
)

from curbcast.functions.bins import KEY_HOUR_WEIGHT, similarity_key
from curbcast.functions.parsing import parse_area_id
from curbcast.model import AREA, BUCKET, MEASURES, Grain
from curbcast.operators.combine import repartition_across_cores
from curbcast.operators.nearest import KeyGrid, nearest_per_group
from curbcast.plans.points import LIMIT_COLUMNS
from curbcast.sources.scratch import broadcast_if_small, materialize_lookup, materialize

POINT_COLUMNS = ("payload_id", "step", "time", "tdry", "precip", "crit")
MATCH_KEYS = ("crit", *LIMIT_COLUMNS)
POINT_GROUP_KEYS = (*MATCH_KEYS, *BUCKET)

# One cell per hour of the day, with wet hours below zero and dry hours above.
KEY_GRID = KeyGrid(width=KEY_HOUR_WEIGHT, first=-24, last=23)
_MATCHED_COLUMN_NAMES = {column: f"matched_{column}" for column in BUCKET}


def filter_history_by_range(
    history: DataFrame, day_min: int, day_max: int, trnd_min: float, trnd_max: float
) -> DataFrame:
    """Return the buckets within the inclusive limits. The filter is pushed down to Parquet or the database."""
    return history.filter(
        col("day").between(day_min, day_max) & col("trnd").between(trnd_min, trnd_max)
    )


def with_area_ids(area_history: DataFrame) -> DataFrame:
    """Parse `comm_pick` as an area id, keeping the raw string in `spelling` and dropping invalid ids."""
    parsed = area_history.withColumns(
        {"spelling": col("comm_pick"), "comm_pick": parse_area_id("comm_pick")}
    )
    return parsed.filter("comm_pick IS NOT NULL")


def get_distinct_limits(points: DataFrame) -> DataFrame:
    """Return the distinct weekday and temperature limits of the points' responses."""
    return points.select(*LIMIT_COLUMNS).distinct()


def group_equivalent_points(
    points: DataFrame, group_keys: Sequence[str] = POINT_GROUP_KEYS
) -> DataFrame:
    """Group the points by `group_keys` and materialize one row per group, with its count in `points`.

    Points in a group match the same buckets, and the bins bound the number of groups. Matching groups instead
    of individual points keeps the per-area fan-out from growing with the archive.
    """
    return materialize(
        points.groupBy(*group_keys).agg(count("*").alias("points")), "alike-points"
    )


def find_candidate_buckets(limits: DataFrame, history: DataFrame) -> DataFrame:
    """Join each set of limits to the `history` rows that fall within it."""
    limits_by_day = limits.selectExpr("*", "explode(sequence(day_min, day_max)) AS day")
    return history.join(limits_by_day, "day").filter(
        "trnd BETWEEN trnd_min AND trnd_max"
    )


def compute_area_coverage(limits: DataFrame, history_with_ids: DataFrame) -> DataFrame:
    """Return the candidate count, area id range and missing ids (`blank`) per set of limits with candidates."""
    counts = history_with_ids.groupBy("comm_pick", "day", "trnd").count()
    return (
        find_candidate_buckets(limits, counts)
        .groupBy(*LIMIT_COLUMNS)
        .agg(
            expr("sum(count) AS area_buckets"),
            expr("min(comm_pick) AS area_min"),
            expr("max(comm_pick) AS area_max"),
            expr(
                "array_except(sequence(min(comm_pick), max(comm_pick)), collect_set(comm_pick)) AS blank"
            ),
        )
    )


def _with_match_key(buckets: DataFrame) -> DataFrame:
    return buckets.withColumn("matched_crit", similarity_key()).withColumnsRenamed(
        _MATCHED_COLUMN_NAMES
    )


def match_city(points: DataFrame, city_history: DataFrame) -> DataFrame:
    """Join each point to its nearest bucket's measures and `matched_*` keys, or nulls if it has no candidates."""
    candidates = _with_match_key(
        find_candidate_buckets(get_distinct_limits(points), city_history)
    )
    return nearest_per_group(
        points,
        candidates,
        "crit",
        "matched_crit",
        KEY_GRID,
        by=LIMIT_COLUMNS,
        prefer=["matched_trnd"],
        how="left",
    )


def match_areas(points: DataFrame, area_history: DataFrame) -> DataFrame:
    """Join one response's points, or the output of `group_equivalent_points`, to each area's nearest bucket.

    Every id between the candidates' minimum and maximum gets a row, with nulls if it has no candidates.
    If a bucket has two raw strings for the same id, the shorter one is used. With many sets of limits, the history is
    partitioned by area before the fan-out, so the replicated rows are not shuffled if the points can be broadcast.
    The result can then be grouped by area without a shuffle.
    """
    limits = get_distinct_limits(points)
    history = with_area_ids(area_history)
    missing_areas = compute_area_coverage(limits, history).selectExpr(
        *LIMIT_COLUMNS, "explode(blank) AS comm_pick"
    )
    if not points.isLocal():
        history = repartition_across_cores(history, "comm_pick")
        missing_areas = repartition_across_cores(missing_areas, "comm_pick")
    return nearest_per_group(
        broadcast_if_small(points),
        _with_match_key(find_candidate_buckets(limits, history)).withColumn(
            "digits", length("spelling")
        ),
        "crit",
        "matched_crit",
        KEY_GRID,
        by=LIMIT_COLUMNS,
        per=AREA.keys,
        prefer=["digits", "matched_trnd"],
        empty_groups=missing_areas,
    ).drop("spelling", "digits")


def match_archive_to_history(points: DataFrame, area_history: DataFrame) -> DataFrame:
    """Return every area's matched measures for each distinct combination of `MATCH_KEYS`."""
    return match_areas(
        group_equivalent_points(points, MATCH_KEYS), area_history
    ).select(*MATCH_KEYS, *AREA.keys, *MEASURES)


def match_archive(points: DataFrame, area_history: DataFrame) -> DataFrame:
    """Join any number of points to every area's measures, using the same matching as `match_areas`.

    Equivalent points are matched once per group. A similarity key matches the same bucket under most limits, so its
    measures are shuffled once, with a list of the limits they apply to. The bins bound the number of distinct limits.

    The archive is sort-merge joined to the result on the similarity key, so it is never broadcast, and adaptive
    query execution handles the skew from a heavily duplicated response.
    """
    limits_lookup = materialize_lookup(
        get_distinct_limits(points).withColumn(
            "limits_id", monotonically_increasing_id()
        ),
        "limits",
    )
    matches = (
        match_archive_to_history(points, area_history)
        .join(limits_lookup, list(LIMIT_COLUMNS))
        .groupBy("crit", *AREA.keys, *MEASURES)
        .agg(collect_list("limits_id").alias("holds_for"))
    )
    return (
        points.join(limits_lookup, list(LIMIT_COLUMNS))
        .join(matches.hint("merge"), "crit")
        .filter("array_contains(holds_for, limits_id)")
        .drop("holds_for", "limits_id")
    )


def score(points: DataFrame, history: DataFrame, grain: Grain) -> DataFrame:
    """Build a forecast table from the points of any number of responses, scoring each independently."""
    match_fn = (
        match_city
        if grain != AREA
        else match_areas if points.isLocal() else match_archive
    )
    return match_fn(points, history).select(*POINT_COLUMNS, *grain.keys, *MEASURES)
