"""Queries for the dashboard's views and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.model import AREA, CITY
from curbcast.plans import advice, dashboard, fleet
from curbcast.queries.workspace import Workspace


def city_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the citywide time series of temperature, rain, rides and income."""
    return dashboard.city_series(Workspace(spark, folder).forecast(CITY))


def forecast_time_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numbered, labelled time selector options for each forecast."""
    return dashboard.time_options(Workspace(spark, folder).points())


def dashboard_map_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Return the map's value, colour range, caption and hover text for each time, metric and area."""
    return dashboard.map_frames(Workspace(spark, folder).forecast(AREA))


def area_map_layer(
    spark: SparkSession, folder: str, step: int = 0, metric: str = "d_mile"
) -> DataFrame:
    """Return each area's boundary with the predicted `metric` at `step`. Defaults to the map's initial view."""
    workspace = Workspace(spark, folder)
    return dashboard.build_map_layer(
        workspace.forecast(AREA), workspace.read("area_boundaries"), step, metric
    )


def metric_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return outlier-robust colour ranges of the map metrics for every archived forecast."""
    return dashboard.compute_colour_ranges_per_response(
        *Workspace(spark, folder).points_and_history(AREA)
    )


def approx_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return one colour range per metric across the whole archive, so its maps are comparable."""
    workspace = Workspace(spark, folder)
    return dashboard.compute_archive_colour_ranges(
        workspace.points(), workspace.history(AREA)
    )


def best_areas_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five areas by income per cab at each time step of each archived forecast."""
    top_areas = advice.rank_best_areas(
        *Workspace(spark, folder).points_and_history(AREA)
    )
    return top_areas.select(
        "payload_id",
        "step",
        "place",
        "time",
        "comm_pick",
        "d_hr_cab",
        "rides",
        "avged_over",
    )


def best_shift_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each area's highest-income eight-hour window in the next two days."""
    return advice.find_best_shift_windows(Workspace(spark, folder).forecast(AREA))


def expected_shift_income(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expected income of an eight-hour shift by start, accounting for transitions between areas."""
    workspace = Workspace(spark, folder)
    return advice.expected_shift_income(
        workspace.forecast(AREA), fleet.count_area_transitions(workspace.read("trips"))
    )
