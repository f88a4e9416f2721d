"""Queries for hourly metrics, the history tables built from them, and other bucket-level aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.jobs import history as history_jobs
from curbcast.jobs import incremental, reloads
from curbcast.model import AREA, BUCKET, CITY, GRAINS
from curbcast.operators.combine import repeat_rows
from curbcast.plans import completion, estimates, history
from curbcast.plans.hourly import with_weather
from curbcast.queries.workspace import Workspace, union_by_grain
from curbcast.sources.database import Database


def hourly_area_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute active cabs, rides and income per pickup area and hour."""
    return Workspace(spark, folder).hours(AREA)


def hourly_city_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute citywide active cabs, rides and income per hour."""
    return Workspace(spark, folder).hours(CITY)


def hourly_area_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Join each area's hourly metrics to every weather report for that hour."""
    workspace = Workspace(spark, folder)
    return repeat_rows(
        with_weather(
            workspace.hours(AREA),
            workspace.reports(),
            ["date", "tdry", "precip", *BUCKET],
        ),
        "reports",
    )


def area_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store each area's mean supply, demand and income per bucket."""
    return Workspace(spark, folder).history(AREA)


def city_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the city's mean supply, demand and income per bucket."""
    return Workspace(spark, folder).history(CITY)


def history_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store both history tables from the raw CSV files."""
    workspace = Workspace(spark, folder)
    store = workspace.new_store("history")
    history_jobs.build_history_from_files(*workspace.trip_and_weather_files(), store)
    return union_by_grain(history_jobs.read_history(store))


def history_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write trips and weather by year, overwrite the reloaded partitions, and rebuild both history tables."""
    workspace = Workspace(spark, folder)
    input_store = workspace.new_store("inputs")
    history_store = workspace.new_store("history")
    reloads.replace_years(
        {
            reloads.TRIPS: workspace.read("trips"),
            reloads.WEATHER: workspace.read("weather_obs"),
        },
        input_store,
    )
    history_jobs.refresh_history(
        workspace.read("trip_reload"),
        workspace.read("weather_reload"),
        input_store,
        history_store,
    )
    return union_by_grain(history_jobs.read_history(history_store))


def history_incremental_update(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize the area history, update it incrementally from the reloads, and return each bucket's change status."""
    workspace = Workspace(spark, folder)
    store = workspace.new_store("history")
    incremental.initialize_history(
        workspace.read("trips"), workspace.read("weather_obs"), store
    )
    return incremental.update_history(
        workspace.read("trip_reload"), workspace.read("weather_reload"), store
    )


def history_database_export(
    spark: SparkSession, folder: str, **limits: float
) -> DataFrame:
    """Export both history tables to a database and read back a range of weekdays and temperatures.

    The connection is configured by `spark.curbcast.jdbc.*`. A local session without these settings falls
    back to an in-memory database. `limits` are passed to `read_exported_history`.
    """
    database = Database.from_settings(spark) or Database.in_memory(spark)
    store = Workspace(spark, folder).history_store(*GRAINS)
    history_jobs.export_history(history_jobs.read_history(store), database)
    return union_by_grain(history_jobs.read_exported_history(database, **limits))


def approx_city_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the city history with approximate active cab counts to avoid shuffling cab IDs."""
    workspace = Workspace(spark, folder)
    hourly_df = estimates.estimate_hourly_metrics(workspace.rides(), CITY)
    return history.compute_bucket_means(
        with_weather(hourly_df, workspace.reports()), CITY
    )


def area_history_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Build the area history weighted by rides and cabs instead of by hours."""
    return history.build_pooled_history(Workspace(spark, folder).area_facts())


def area_demand_zero_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Compute expected rides per area and bucket, counting hours without rides as zero."""
    workspace = Workspace(spark, folder)
    return history.compute_zero_filled_demand(workspace.rides(), workspace.reports())


def history_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quantiles of hourly income per cab for each bucket."""
    return history.compute_income_quantiles(Workspace(spark, folder).area_facts())


def rain_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the uplift in each area's rides and income under light and heavy rain."""
    return history.compute_rain_uplift(
        history.compute_bucket_means(Workspace(spark, folder).area_facts(), AREA)
    )


def demand_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the area-hours whose ride counts are anomalous for their bucket."""
    return history.detect_demand_anomalies(Workspace(spark, folder).area_facts())


def learned_history_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Impute measures for area buckets that have no history."""
    return completion.impute_missing_buckets(
        history.compute_bucket_means(Workspace(spark, folder).area_facts(), AREA)
    )
