"""Active cabs, rides and income per hour.

Rides are first aggregated by hour and cab. That key is granular enough to avoid skew from a busy hour or area,
partial aggregation reduces a busy cab before the shuffle, and counting the rows gives an exact distinct cab count.
The output size is bounded by the date range: one row per hour and area, regardless of trip volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count, expr, isnull, sha2, unhex

from curbcast.functions.aggregates import sum_columns
from curbcast.model import BUCKET, CITY, GRAINS, Grain
from curbcast.plans.weather import count_reports

# Additive measures, each mapped to the SQL expression for a single ride's contribution.
RIDE_TOTALS = {
    "sum_fares": "total",
    "sum_permile": "permile",
    "sum_permin": "permin",
    "rides": "1L",
}


def ride_total_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute `RIDE_TOTALS` for a group of rides."""
    return [expr(f"sum({value}) AS {name}") for name, value in RIDE_TOTALS.items()]


def aggregate_cab_hours(rides: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ride totals by hour, `keys` and cab. Rides with a null cab id are grouped together."""
    return rides.groupBy("startrnd", *keys, "taxi").agg(*ride_total_aggregates())


def metrics_from_totals(totals: DataFrame, grain: Grain) -> DataFrame:
    """Derive the hourly metrics from each hour's ride totals and cab count (`taxis`)."""
    return totals.selectExpr(
        "startrnd",
        *grain.keys,
        "taxis",
        "sum_fares",
        "sum_permile / rides AS avg_permile",
        "sum_permin / rides AS avg_permin",
        "rides",
        "try_divide(sum_fares, taxis) AS d_hr_cab",
        "sum_fares / rides AS avg_perride",
    )


def metrics_from_cab_hours(cab_hours: DataFrame, grain: Grain) -> DataFrame:
    """Derive the hourly metrics from `aggregate_cab_hours` output, which must use exactly the grain's keys."""
    totals = cab_hours.groupBy("startrnd", *grain.keys).agg(
        count("taxi").alias("taxis"), *sum_columns(RIDE_TOTALS)
    )
    return metrics_from_totals(totals, grain)


def rollup_metrics_by_grain(partial_totals: DataFrame) -> dict[Grain, DataFrame]:
    """Compute area and city hourly metrics with a single scan and shuffle of `partial_totals`.

    Input rows are keyed by hour, area and cab, and keys may repeat. Each row is aggregated twice: its `RIDE_TOTALS`
    are summed by area, and its area is collected by cab. Each cab row then adds one to the cab count of the city
    and of every area it worked in that hour.

    The grains are split only after the final aggregation. Filtering on a grouping key would make each grain read
    and aggregate the shuffled cab rows separately.
    """
    area_row = ["false", "comm_pick", *RIDE_TOTALS]
    cab_row = ["true", "taxi", *["NULL"] * len(RIDE_TOTALS)]
    stack_expr = f"stack(2, {', '.join(area_row + cab_row)}) AS (is_cab, key, {', '.join(RIDE_TOTALS)})"
    totals = (
        partial_totals.selectExpr("startrnd", "struct(comm_pick) AS area", stack_expr)
        .groupBy("startrnd", "is_cab", "key")
        .agg(*sum_columns(RIDE_TOTALS), collect_set("area").alias("areas"))
        .selectExpr("*", "explode(array_prepend(areas, NULL)) AS area")
        .groupBy("startrnd", isnull("area"), col("area.comm_pick").alias("comm_pick"))
        .agg(
            expr("count(area) = 0 AS is_city"),
            expr("count_if(is_cab AND key IS NOT NULL) AS taxis"),
            *sum_columns(RIDE_TOTALS),
        )
    )
    return {
        grain: metrics_from_totals(
            totals.filter(col("is_city") == (grain == CITY)), grain
        )
        for grain in GRAINS
    }


def compute_hourly_metrics(rides: DataFrame, grain: Grain) -> DataFrame:
    """Compute metrics at the given grain for each hour with rides. A null hour or area forms its own group."""
    return metrics_from_cab_hours(aggregate_cab_hours(rides, grain.keys), grain)


def compute_hourly_metrics_by_grain(
    rides: DataFrame, grains: Sequence[Grain]
) -> dict[Grain, DataFrame]:
    """Compute hourly metrics for one or both grains with a single scan and shuffle of the rides."""
    if len(grains) == 1:
        # Cab ids are only counted, so shuffle a 32-byte hash instead of the long id.
        hashed_rides = rides.withColumn("taxi", unhex(sha2("taxi", 256)))
        return {grain: compute_hourly_metrics(hashed_rides, grain) for grain in grains}
    return rollup_metrics_by_grain(
        rides.withColumns({name: expr(value) for name, value in RIDE_TOTALS.items()})
    )


def with_weather(
    hourly: DataFrame, reports: DataFrame, weather_columns: Sequence[str] = BUCKET
) -> DataFrame:
    """Join each hourly row to its hour's `weather_columns`, with the report count `reports` as the row weight.

    An hour without a report is dropped, and an hour with two reports counts twice.
    """
    report_counts = count_reports(reports, weather_columns).withColumnRenamed(
        "timernd", "startrnd"
    )
    return hourly.join(report_counts, "startrnd")
