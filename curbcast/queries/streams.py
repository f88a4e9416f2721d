"""Streaming queries that process all available input and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.jobs.forecast import read_forecasts
from curbcast.model import AREA, AREA_HOURS, CITY, GRAINS
from curbcast.queries.workspace import Workspace, union_by_dataset, union_by_grain
from curbcast.session import create_stateful_session
from curbcast.sources.scratch import create_scratch_folder
from curbcast.streaming import forecasts, service, trips
from curbcast.streaming.sinks import appended_rows_path


def stream_trip_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest trip CSV files as they arrive and append the cleaned rides to a table."""
    trip_stream = Workspace(spark, folder).csv_files("taxi").stream()
    output_root = create_scratch_folder(spark, "rides")
    trips.ingest_rides(trip_stream, output_root).awaitTermination()
    return spark.read.schema(
        trips.clean_rides_with_file_path(trip_stream).schema
    ).parquet(appended_rows_path(output_root))


def stream_trip_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate trip rows streamed from overlapping downloads."""
    workspace = Workspace(create_stateful_session(spark), folder)
    output_root = create_scratch_folder(spark, "distinct-trips")
    trips.deduplicate_trips(
        workspace.stream("trips").unionByName(workspace.stream("trip_reload")),
        output_root,
    ).awaitTermination()
    return spark.read.parquet(appended_rows_path(output_root))


def stream_hourly_area_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Update the hourly area metrics from the trip stream, including late-arriving trips."""
    workspace = Workspace(spark, folder)
    store = workspace.new_store("area-hours")
    trips.maintain_area_hours(workspace.stream("trips"), store).awaitTermination()
    return store.read(AREA_HOURS)


def stream_area_history(spark: SparkSession, folder: str) -> DataFrame:
    """Update the area history incrementally as trips arrive, instead of rebuilding it monthly."""
    workspace = Workspace(spark, folder)
    store = workspace.new_store("history")
    trips.maintain_area_history(
        workspace.stream("trips"), workspace.read("weather_obs"), store
    ).awaitTermination()
    return store.read(AREA.history_table)


def stream_cab_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Update each cab's shifts from the trip stream, handling out-of-order trips."""
    workspace = Workspace(spark, folder)
    store = workspace.new_store("shifts")
    trips.maintain_shifts(workspace.stream("trips"), store).awaitTermination()
    return store.read(trips.SHIFTS)


def forecast_refresh_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the published city and area forecasts as weather responses arrive."""
    workspace = Workspace(spark, folder)
    history_store = workspace.history_store(*GRAINS)
    forecast_store = workspace.new_store("forecast")
    forecasts.refresh_forecasts(
        workspace.stream("forecast_payloads"), history_store, forecast_store, None
    ).awaitTermination()
    return union_by_grain(read_forecasts(forecast_store))


def stream_history_to_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Update the history and forecasts at both grains as trips, weather reports and weather responses arrive."""
    workspace = Workspace(spark, folder)
    store = workspace.new_store("service")
    service.serve(
        *map(workspace.stream, ("trips", "weather_obs", "forecast_payloads")),
        store,
        None,
    ).awaitTermination()
    return union_by_dataset(store, store)


def stream_latest_forecast_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest city prediction for each hour, including past hours."""
    workspace = Workspace(spark, folder)
    response_stream = workspace.stream("forecast_payloads")
    store = workspace.new_store("predictions")
    forecasts.maintain_latest_predictions(
        response_stream, workspace.history(CITY), store
    ).awaitTermination()
    return store.read(forecasts.LATEST_PREDICTIONS)


def stream_forecast_vs_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Match each forecast point to the weather report for its hour with a stream-stream join."""
    workspace = Workspace(create_stateful_session(spark), folder)
    output_root = create_scratch_folder(spark, "pairs")
    response_stream = workspace.stream("forecast_payloads")
    observation_stream = workspace.stream("weather_obs")
    forecasts.join_with_observations(
        response_stream, observation_stream, output_root
    ).awaitTermination()
    return spark.read.parquet(appended_rows_path(output_root))
