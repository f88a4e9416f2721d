"""Schemas and readers for the Parquet input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_TRIP_SCHEMA = """
    id string, taxi string, start_str string, end_str string, dur float, dist float,
    tract_pick string, tract_drop string, comm_pick string, comm_drop string,
    fare float, tip float, toll float, extra float, trip_tot float, payment_type string, company string,
    pick_lat string, pick_lon string, pick_location string,
    drop_lat string, drop_lon string, drop_location string, file_year int
"""
_WEATHER_SCHEMA = """
    station string, date timestamp_ntz, report string, source1 string,
    daily_max_temp string, daily_min_temp string, daily_precip string, tdry float, precip float,
    dew_point string, weather_type string, humidity string, visibility string, wind_speed string,
    rem string, file_year int
"""
_LINE_ARCHIVE_SCHEMA = "file_path string, line_no bigint, line_text string"

SCHEMAS = {
    "trips": _TRIP_SCHEMA,
    "trip_reload": _TRIP_SCHEMA,
    "weather_obs": _WEATHER_SCHEMA,
    "weather_reload": _WEATHER_SCHEMA,
    "forecast_payloads": "payload_id bigint, landed_at timestamp_ntz, body string",
    "trip_csv_lines": _LINE_ARCHIVE_SCHEMA,
    "weather_csv_lines": _LINE_ARCHIVE_SCHEMA,
    "csv_schemas": "folder string, schema_text string",
    "area_boundaries": "area_numbe string, community string, geometry string",
}

# Limit the input size of each micro-batch, so a backlog is processed in bounded steps.
MAX_BATCH_BYTES = 16 * 1024**3


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables under `folder`, each a Parquet file or folder named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def stream(self, table: str, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")
