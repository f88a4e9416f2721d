"""Cleaning, data quality and enrichment queries for individual rides and weather reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.plans import audits, enrichment, estimates
from curbcast.plans.trips import RIDE_COLUMNS
from curbcast.queries.workspace import Workspace


def trips_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Remove outlier trips and add start hour, revenue and capped rates."""
    return Workspace(spark, folder).rides().select(*RIDE_COLUMNS)


def weather_binned(spark: SparkSession, folder: str) -> DataFrame:
    """Bin the city station's hourly reports by temperature, rain, weekday and hour."""
    return Workspace(spark, folder).reports()


def trip_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw trips that each cleaning rule drops, defaults or caps, per file year and company."""
    workspace = Workspace(spark, folder)
    return audits.summarize_rule_outcomes(workspace.read("trips"), workspace.reports())


def trip_cap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quantiles of totals and uncapped rates per file year to check the outlier threshold and caps."""
    return audits.cap_quantiles(Workspace(spark, folder).read("trips"))


def approx_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of per-ride pay by area and hour of day."""
    return estimates.ride_pay_quantiles(Workspace(spark, folder).rides())


def weather_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in the weather reports and count the rides that each gap excludes from the history."""
    workspace = Workspace(spark, folder)
    return audits.find_coverage_gaps(workspace.rides(), workspace.reports())


def trip_nearest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Join each ride to the weather report nearest in time, so coverage gaps don't drop rides."""
    workspace = Workspace(spark, folder)
    return enrichment.join_nearest_reports(workspace.rides(), workspace.reports())


def wet_dry_trip_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match each wet-weather ride to the most similar dry-weather ride in the same area."""
    workspace = Workspace(spark, folder)
    return enrichment.match_wet_to_dry_rides(workspace.rides(), workspace.reports())


def pickup_area_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing pickup areas from trip coordinates and area boundaries."""
    workspace = Workspace(spark, folder)
    return enrichment.recover_pickup_areas(
        workspace.read("trips"), workspace.read("area_boundaries")
    )


def learned_fare_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing fares from distance and duration."""
    return enrichment.impute_fares(Workspace(spark, folder).read("trips"))
