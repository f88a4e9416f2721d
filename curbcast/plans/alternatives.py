"""Alternative forecasting methods to nearest-match lookup on the similarity key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    expr,
    flatten,
    grouping_id,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
)

from curbcast.functions.aggregates import weighted_mean
from curbcast.functions.parsing import prevent_inlining
from curbcast.operators.combine import join_null_safe, repartition_across_cores
from curbcast.operators.polygons import find_adjacent_shapes
from curbcast.operators.smoothing import smooth_over_graph
from curbcast.plans.hourly import with_weather
from curbcast.sources.scratch import materialize

# Grouping keys of the finest level. Each coarser level drops the last remaining key.
_BACKOFF_KEYS = ("hour", "day", "prnd", "trnd")

# Weight of precipitation in the weather distance: one inch of rain counts as this many degrees.
DEGREES_PER_INCH = 50

# Layout of the 63-bit packed sort key: 16 million past hours, and distances up to 2.7 billion degrees.
_POSITIONS = 2**24
_MAX_DISTANCE = 2**38


def backoff_forecast(points: DataFrame, facts: DataFrame) -> DataFrame:
    """Return mean rides and income per area and point of one forecast, using the finest `level` with data.

    Level 1 is the exact bucket. Later levels drop temperature, rain, weekday and hour, in that order.
    The points must use the same bins as the history.
    """
    num_levels = len(_BACKOFF_KEYS) + 1
    grouping_sets = [
        ["comm_pick", *_BACKOFF_KEYS[:num_keys]] for num_keys in range(num_levels)
    ]
    means = (
        facts.filter("comm_pick IS NOT NULL")
        .groupingSets(grouping_sets, "comm_pick", *_BACKOFF_KEYS)
        .agg(
            (bit_count(grouping_id()) + 1).alias("level"),
            F.sum("reports").alias("avged_over"),
            weighted_mean("rides", "reports").alias("rides"),
            weighted_mean("d_hr_cab", "reports").alias("d_hr_cab"),
        )
    )
    lookup_keys = points.selectExpr(
        "*", f"explode(sequence(1, {num_levels})) AS level"
    ).selectExpr(
        "step",
        "time",
        "level",
        *[
            f"if(level < {num_levels - index}, {key}, NULL) AS {key}"
            for index, key in enumerate(_BACKOFF_KEYS)
        ],
    )
    return (
        join_null_safe(means, lookup_keys, ["level", *_BACKOFF_KEYS])
        .groupBy("step", "comm_pick", "time")
        .agg(
            min_by(struct("level", "avged_over", "rides", "d_hr_cab"), "level").alias(
                "finest"
            )
        )
        .select("step", "comm_pick", "time", "finest.*")
    )


def analog_forecast(
    points: DataFrame, city_hours: DataFrame, reports: DataFrame, k: int = 10
) -> DataFrame:
    """Average citywide rides and income over each point's `k` most similar hours before its issue time.

    Candidates must have the same weekday and hour; ties go to the most recent. Each of these 168 slots
    grows by only one hour a week, so its history is collected into one array. Each point joins to a single
    row and selects its analogs from that array, which avoids shuffling point-hour pairs.
    """
    history = (
        with_weather(
            city_hours,
            reports.filter("tdry IS NOT NULL"),
            ["day", "hour", "tdry", "precip"],
        )
        .selectExpr(
            "day",
            "hour",
            f"array_repeat(struct(startrnd, tdry, precip, rides, d_hr_cab), int(least(reports, {k}))) AS copies",
        )
        .groupBy("day", "hour")
        .agg(sort_array(flatten(collect_list("copies")), asc=False).alias("past"))
    )

    def distance_hundredths_sql(past_hour: str) -> str:
        distance = f"abs({past_hour}.tdry - tdry) + {DEGREES_PER_INCH} * abs({past_hour}.precip - precip)"
        return f"floor(({distance}) * 100 + 0.5D)"

    def mean_sql(measure: str) -> str:
        values = f"array_compact(nearest.{measure})"
        return f"try_divide(aggregate({values}, 0D, (sum, value) -> sum + value), size({values})) AS {measure}"

    # Pack the distance and array index into one integer, which sorts much faster than a struct.
    sort_key = f"least({distance_hundredths_sql('h')}, {_MAX_DISTANCE}) * {_POSITIONS} + position"
    sort_keys = f"array_compact(transform(past, (h, position) -> if(h.startrnd < issued_hour, {sort_key}, NULL)))"
    nearest = f"transform(slice(sort_array({sort_keys}), 1, {k}), rank -> past[int(rank % {_POSITIONS})])"
    return (
        repartition_across_cores(points, "payload_id", "step")
        .join(materialize(history, "past-hours"), ["day", "hour"], "left")
        .withColumn("nearest", prevent_inlining(expr(nearest)))
        .selectExpr(
            "payload_id",
            "step",
            "time",
            "coalesce(array_size(nearest), 0) AS analogs",
            f"{distance_hundredths_sql('try_element_at(nearest, -1)')} / 100 AS max_distance",
            mean_sql("rides"),
            mean_sql("d_hr_cab"),
        )
    )


def smoothed_forecast(
    area_forecast: DataFrame, boundaries: DataFrame, metric: str = "d_mile"
) -> DataFrame:
    """Return one forecast's raw and spatially smoothed metric for every area with a boundary.

    An area's own value is weighted by the number of hours it was averaged over, and each neighbour has
    weight 1. Missing values are imputed from the surrounding areas.
    """
    shapes = boundaries.selectExpr("try_cast(area_numbe AS int) AS shape", "geometry")
    last_step = area_forecast.agg(F.max("step")).scalar()
    adjacency_by_step = (
        shapes.join(find_adjacent_shapes(shapes), "shape", "left")
        .groupBy(col("shape").alias("node"))
        .agg(collect_list("neighbour").alias("neighbours"))
        .withColumn("steps", sequence(lit(0), last_step))
        .selectExpr("node", "neighbours", "explode(steps) AS step")
    )
    values = area_forecast.selectExpr(
        "step", "comm_pick AS node", f"{metric} AS value", "avged_over"
    )
    nodes = adjacency_by_step.join(values, ["step", "node"], "left").selectExpr(
        "step",
        "node",
        "neighbours",
        "value",
        "if(value IS NULL, 0, avged_over) AS weight",
    )
    return smooth_over_graph(nodes, ["step"]).selectExpr(
        "step",
        "node AS comm_pick",
        "size(neighbours) AS neighbours",
        f"value AS {metric}",
        "smoothed",
    )
