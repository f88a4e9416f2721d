"""Queries on cab activity and area trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.model import AREA
from curbcast.plans import estimates, fleet, models, waits
from curbcast.queries.workspace import Workspace


def cab_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each cab's rides into shifts and compute income per hour worked."""
    intervals_df = fleet.build_ride_intervals(Workspace(spark, folder).rides())
    return fleet.summarize_shifts(fleet.merge_into_shifts(intervals_df))


def cab_wait_times(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize wait times between fares and same-area pickups by area, time and rain."""
    workspace = Workspace(spark, folder)
    return waits.compute_wait_times(workspace.rides(), workspace.reports())


def cab_income_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly distribution of income per active hour across cabs."""
    return fleet.compute_income_distribution(Workspace(spark, folder).rides())


def approx_active_cabs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct cab count per area over a trailing 30-day window."""
    return estimates.trailing_active_cabs(Workspace(spark, folder).rides())


def area_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each area's monthly rides and income year over year."""
    return fleet.compute_year_over_year(Workspace(spark, folder).hours(AREA))


def cab_location_steady_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the steady-state distribution of cab locations, assuming cabs always take the next fare."""
    return fleet.compute_steady_state_locations(
        fleet.count_area_transitions(Workspace(spark, folder).read("trips"))
    )


def learned_area_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster areas by their weekly demand profiles."""
    return models.cluster_areas(Workspace(spark, folder).rides())
