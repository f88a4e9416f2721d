"""Ingestion and validation queries for CSV files, weather API responses and trip reloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.jobs import ingest, reloads
from curbcast.plans import audits
from curbcast.queries.workspace import CSV_ARCHIVE_TABLES, Workspace


def trip_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load all trip CSV files into a typed table using their schema descriptor."""
    workspace = Workspace(spark, folder)
    store = workspace.new_store("ingest")
    ingest.ingest_trips(workspace.csv_files("taxi"), store)
    return store.read(ingest.TYPED_TRIPS)


def weather_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the wide weather CSV files, keeping the columns required by the history tables."""
    workspace = Workspace(spark, folder)
    store = workspace.new_store("ingest")
    ingest.ingest_weather(workspace.csv_files("weather"), store)
    return store.read(ingest.TYPED_WEATHER)


def csv_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the header and lines of each source file, and quarantine invalid lines."""
    workspace = Workspace(spark, folder)
    store = workspace.new_store("audit")
    validated = [
        audits.validate_lines(
            workspace.read(table), source, workspace.csv_schema(source)
        )
        for source, table in CSV_ARCHIVE_TABLES.items()
    ]
    ingest.audit_files(validated, store)
    return store.read(ingest.FILE_AUDIT)


def forecast_payload_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a validation status to each weather response and quarantine unusable responses."""
    workspace = Workspace(spark, folder)
    store = workspace.new_store("responses")
    ingest.validate_responses(workspace.read("forecast_payloads"), store)
    return store.read(ingest.RESPONSE_STATUS)


def trip_year_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Write trips partitioned by year, then overwrite only the partitions present in a reload."""
    workspace = Workspace(spark, folder)
    store = workspace.new_store("inputs")
    reloads.replace_years({reloads.TRIPS: workspace.read("trips")}, store)
    reloads.replace_years({reloads.TRIPS: workspace.read("trip_reload")}, store)
    return store.read(reloads.TRIPS)


def trip_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Write trips deduplicated by ID, then upsert corrected and late-arriving trips from a reload."""
    workspace = Workspace(spark, folder)
    store = workspace.new_store("inputs")
    reloads.merge_trips(workspace.read("trips"), store)
    merged_df = reloads.merge_trips(workspace.read("trip_reload"), store)
    return merged_df.select(
        "id", "action", "start_str", "comm_pick", "fare", "tip", "trip_tot"
    )


def trip_reload_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trips that a reload adds, removes or updates."""
    workspace = Workspace(spark, folder)
    return audits.diff_reload(workspace.read("trips"), workspace.read("trip_reload"))


def trip_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the completeness of the original download against the reload, by month and company."""
    workspace = Workspace(spark, folder)
    return audits.download_completeness(
        workspace.read("trips"), workspace.read("trip_reload")
    )
