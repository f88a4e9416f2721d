"""Enrich individual trips with weather, a matched dry-weather ride, a pickup area or an imputed fare."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, hour, isnull, negative

from curbcast.functions.clock import month_start
from curbcast.functions.parsing import parse_number
from curbcast.model import DEFAULT_RULES, Rules
from curbcast.operators.nearest import nearest_join
from curbcast.operators.polygons import COORDINATE, locate_points
from curbcast.operators.quantiles import magnitude_cell
from curbcast.operators.regression import fit_linear, predict_linear
from curbcast.plans.trips import filter_outliers
from curbcast.sources.scratch import materialize_lookup

# Distance (miles) and duration (seconds) bounds for trips used in the fare model.
_PLAUSIBLE_TRIP_FILTER = "dist > 0 AND dist <= 100 AND dur > 1 AND dur <= 14400"
_DISTANCE_CELLS_PER_E_FOLD = 2


def join_nearest_reports(rides: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each ride with a valid start time to the nearest weather report, adding the seconds until that report.

    Ties go to the earlier report, then the higher temperature, then the higher precipitation.
    """
    ride_starts = rides.filter("start_time IS NOT NULL").select("id", "start_time")
    candidates = reports.selectExpr("date AS start_time", "date", "tdry", "precip")
    tie_breakers = [isnull("tdry"), negative("tdry"), negative("precip")]
    matched = nearest_join(
        ride_starts, candidates, "start_time", cell=month_start, prefer=tie_breakers
    )
    return matched.withColumn("gap_seconds", expr("bigint(date - start_time)"))


def match_wet_to_dry_rides(rides: DataFrame, reports: DataFrame) -> DataFrame:
    """Match each ride in a wet hour to the dry ride with the closest trip distance in the same area and hour of day.

    An hour is wet if any of its reports is. Ties go to the shorter ride, then by id, duration and revenue.
    """
    wet_flags = reports.groupBy(col("timernd").alias("startrnd")).agg(
        expr("any(prnd > 0) AS wet")
    )
    eligible = (
        rides.filter("comm_pick IS NOT NULL AND dist > 0")
        .join(materialize_lookup(wet_flags, "wet-hours"), "startrnd")
        .withColumn("hour", hour("startrnd"))
    )
    columns = ["id", "dist", "dur", "total"]
    wet = eligible.filter("wet").select("id", "comm_pick", "hour", *columns[1:])
    dry = eligible.filter("NOT wet").selectExpr(
        "comm_pick", "hour", "dist", *[f"{c} AS match_{c}" for c in columns]
    )
    return nearest_join(
        wet,
        dry,
        "dist",
        cell=lambda dist: magnitude_cell(dist, _DISTANCE_CELLS_PER_E_FOLD),
        by=["comm_pick", "hour"],
    ).drop("hour")


def recover_pickup_areas(trips: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return trips that have no pickup area, with the area containing their coordinates and a `status`.

    The status is `found`, `outside` or `no_point`. Points on a shared border get the lower area id. Many trips
    have the same coordinates, so these are deduplicated before the point-in-polygon lookup.
    """
    coordinates = parse_number("pick_lon").alias("lon"), parse_number("pick_lat").alias(
        "lat"
    )
    trips_without_area = trips.filter("comm_pick IS NULL").select(
        "id", "pick_lat", "pick_lon", *coordinates
    )
    distinct_points = (
        trips_without_area.select("lon", "lat")
        .dropna()
        .distinct()
        .selectExpr(
            "*",
            f"try_cast(lon AS {COORDINATE}) AS x",
            f"try_cast(lat AS {COORDINATE}) AS y",
        )
    )
    areas = (
        locate_points(
            distinct_points, boundaries.withColumnRenamed("area_numbe", "shape")
        )
        .groupBy("lon", "lat")
        .agg(expr("min_by(shape, try_cast(shape AS bigint)) AS comm_pick"))
    )
    status = """CASE WHEN lon IS NULL OR lat IS NULL THEN 'no_point'
                     WHEN comm_pick IS NULL THEN 'outside' ELSE 'found' END AS status"""
    located = trips_without_area.join(
        materialize_lookup(areas, "pickup-areas"), ["lon", "lat"], "left"
    )
    return located.selectExpr("id", "pick_lat", "pick_lon", status, "comm_pick")


def impute_fares(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Estimate missing fares of plausible trips by least-squares regression on distance and duration."""
    plausible_trips = filter_outliers(trips, rules).filter(_PLAUSIBLE_TRIP_FILTER)
    features = ["dist", "dur"]
    fare_model = fit_linear(
        plausible_trips.filter(f"fare > 0 AND fare < {rules.max_total}D"),
        [],
        features,
        "fare",
    )
    return (
        plausible_trips.filter("fare IS NULL")
        .withColumn("coefficients", fare_model.select("coefficients").scalar())
        .select("id", *features, predict_linear(features).alias("predicted_fare"))
    )
