"""Dashboard datasets: the city time series, the time selector and the map."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array, when, xxhash64

from curbcast.functions.labels import (
    METRIC_LABELS,
    dated_time_label,
    hover_summary,
    long_time_label,
    map_caption,
    short_time_label,
)
from curbcast.operators.combine import join_null_safe, repartition_across_cores
from curbcast.operators.quantiles import pooled_quantiles, sorted_list_quantile
from curbcast.plans.forecast import (
    MATCH_KEYS,
    group_equivalent_points,
    match_archive_to_history,
    match_areas,
)
from curbcast.plans.points import LIMIT_COLUMNS
from curbcast.sources.scratch import materialize_lookup

# Lower and upper quantiles that bound each metric's colour scale. The rides scale has a fixed lower bound.
COLOUR_QUANTILES = {
    "d_mile": (0.05, 0.95),
    "d_min": (0.05, 0.95),
    "d_ride": (0.05, 0.95),
    "rides": (None, 0.99),
}
RIDES_SCALE_START = 20

# Approximate number of forecasts whose values a task holds in memory at once.
FORECASTS_PER_BATCH = 1000


def city_series(city_forecast: DataFrame) -> DataFrame:
    """Build the city time series, adding precipitation scaled by ten so it can share the temperature axis."""
    return city_forecast.select(
        "step",
        "time",
        dated_time_label("time").alias("label"),
        "tdry",
        "precip",
        expr("precip * 10 AS precip_x10"),
        "rides",
        "d_hr_cab",
        "d_mile",
    ).orderBy("step")


def time_options(points: DataFrame) -> DataFrame:
    """Build the time selector options. The first is labelled `now`."""
    label = when(col("step") == 0, "now").otherwise(short_time_label("time"))
    return points.select(
        "payload_id",
        "step",
        "time",
        label.alias("label"),
        long_time_label("time").alias("long_label"),
    )


def _colour_quantile_sql(bound: int, quantile_sql: Callable[[float], str]) -> str:
    """Build SQL for the lower (0) or upper (1) quantile of a row's `metric`.

    `quantile_sql` maps a probability to the SQL expression for that quantile.
    """
    probabilities = {
        metric: bounds[bound]
        for metric, bounds in COLOUR_QUANTILES.items()
        if bounds[bound] is not None
    }
    cases = [
        f"WHEN '{metric}' THEN {quantile_sql(p)}" for metric, p in probabilities.items()
    ]
    return f"CASE metric {' '.join(cases)} END"


def _with_colour_range(quantiles: DataFrame, low: str, high: str) -> DataFrame:
    lower_bound = f"if(metric = 'rides', {RIDES_SCALE_START}, floor({low}))"
    return quantiles.selectExpr(
        "*", f"{lower_bound} AS c_min", f"ceil({high}) AS c_max"
    )


def compute_colour_ranges(area_forecast: DataFrame) -> DataFrame:
    """Compute each forecast's colour range per metric from exact quantiles over all its areas and times.

    Each group is one forecast of a few thousand values, small enough to sort as an array. Quantiles are first
    rounded to four decimals so that floating-point error can't shift the scale. For a whole archive, see
    `compute_colour_ranges_per_response`.
    """
    low, high = (
        _colour_quantile_sql(bound, partial(sorted_list_quantile, "sorted"))
        for bound in (0, 1)
    )
    quantiles = (
        area_forecast.groupBy("payload_id")
        .agg(
            *[
                sort_array(collect_list(metric)).alias(metric)
                for metric in COLOUR_QUANTILES
            ]
        )
        .unpivot("payload_id", list(COLOUR_QUANTILES), "metric", "sorted")
        .selectExpr(
            "payload_id",
            "metric",
            "bigint(size(sorted)) AS n",
            f"{low} AS q_low",
            f"{high} AS q_high",
        )
    )
    return _with_colour_range(quantiles, "round(q_low, 4)", "round(q_high, 4)")


def _assign_batches(points: DataFrame, batch_size: int) -> DataFrame:
    """Add a `batch` id that groups up to about `batch_size` whole responses with the same limits."""
    responses = points.groupBy("payload_id").agg(
        F.min(xxhash64(*LIMIT_COLUMNS)).alias("kin")
    )
    counts = materialize_lookup(
        responses.groupBy("kin").count(), "responses-per-limits"
    )
    batch = f"xxhash64(kin, pmod(xxhash64(payload_id), ceil(count / {batch_size}))) AS batch"
    return join_null_safe(
        points,
        responses.join(counts, "kin").selectExpr("payload_id", batch),
        ["payload_id"],
    )


def compute_colour_ranges_per_response(
    points: DataFrame, area_history: DataFrame, batch_size: int = FORECASTS_PER_BATCH
) -> DataFrame:
    """Compute the same ranges as `compute_colour_ranges` for the area forecasts of any number of responses.

    Both inputs should be materialized. Responses with equal limits share most of their matches, so they are
    batched to shuffle the area values once per batch and match instead of once per point.
    """
    keys = list(MATCH_KEYS)
    payload_ids = (
        _assign_batches(points, batch_size)
        .groupBy("batch", *keys)
        .agg(collect_list("payload_id").alias("takers"))
    )
    values = (
        repartition_across_cores(match_archive_to_history(points, area_history), *keys)
        .groupBy(*keys)
        .agg(*[collect_list(metric).alias(metric) for metric in COLOUR_QUANTILES])
    )
    pooled = pooled_quantiles(
        payload_ids.join(values.hint("merge"), keys),
        "batch",
        "takers",
        COLOUR_QUANTILES,
    )
    quantiles = pooled.selectExpr(
        "owner AS payload_id",
        "name AS metric",
        "n",
        "quantiles[0] AS q_low",
        "quantiles[1] AS q_high",
    )
    return _with_colour_range(quantiles, "round(q_low, 4)", "round(q_high, 4)")


def compute_archive_colour_ranges(
    points: DataFrame, area_history: DataFrame
) -> DataFrame:
    """Compute one colour range per metric across the area forecasts of all points, using nearest-rank quantiles.

    Every predicted value comes from the history, so it is enough to count how often each is matched and
    sort at most one row per history row.
    """
    value_counts = (
        match_areas(group_equivalent_points(points), area_history)
        .groupBy(*COLOUR_QUANTILES)
        .agg(F.sum("points").alias("times"))
        .unpivot("times", list(COLOUR_QUANTILES), "metric", "value")
        .filter("value IS NOT NULL")
    )
    window = Window.partitionBy("metric")
    ranked = value_counts.withColumns(
        {
            "rank": F.sum("times").over(window.orderBy("value")),
            "n": F.sum("times").over(window),
        }
    )
    low, high = (
        _colour_quantile_sql(bound, lambda p: f"min(if(rank >= {p} * n, value, NULL))")
        for bound in (0, 1)
    )
    quantiles = ranked.groupBy("metric", "n").agg(
        expr(f"{low} AS q_low"), expr(f"{high} AS q_high")
    )
    return _with_colour_range(quantiles, "q_low", "q_high")


def map_frames(area_forecast: DataFrame) -> DataFrame:
    """Return the value, colour range, caption and hover text for every time, metric and area of one forecast."""
    values = area_forecast.withColumn("summary", hover_summary()).unpivot(
        ["payload_id", "step", "comm_pick", "time", "summary"],
        list(METRIC_LABELS),
        "metric",
        "value",
    )
    caption = map_caption("metric", "time").alias("caption")
    return values.join(
        compute_colour_ranges(area_forecast), ["payload_id", "metric"]
    ).select(
        "step",
        "metric",
        "comm_pick",
        "time",
        "value",
        "c_min",
        "c_max",
        caption,
        "summary",
    )


def build_map_layer(
    area_forecast: DataFrame,
    boundaries: DataFrame,
    step: int = 0,
    metric: str = "d_mile",
) -> DataFrame:
    """Join each area's geometry to one metric at one forecast step."""
    if metric not in METRIC_LABELS:
        raise ValueError(
            f"metric must be one of {', '.join(METRIC_LABELS)}, not {metric!r}"
        )
    shapes = boundaries.selectExpr(
        "try_cast(area_numbe AS int) AS comm_pick", "community", "geometry"
    )
    values = area_forecast.filter(col("step") == step).select(
        "comm_pick", "time", col(metric).alias("value")
    )
    return values.join(shapes, "comm_pick")
