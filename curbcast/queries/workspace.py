"""Shared setup and helpers for queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from curbcast.jobs.forecast import publish_points, read_forecasts
from curbcast.jobs.history import build_history, read_history
from curbcast.model import AREA, MEASURES, Grain
from curbcast.operators.combine import union_tables
from curbcast.plans.forecast import POINT_COLUMNS, with_area_ids
from curbcast.plans.history import AREA_BUCKET
from curbcast.plans.hourly import compute_hourly_metrics, with_weather
from curbcast.plans.points import (
    DEFAULT_POINT_RULES,
    PointRules,
    extract_forecast_points,
    newest_points,
)
from curbcast.plans.trips import clean_rides
from curbcast.plans.weather import bin_reports
from curbcast.session import run_concurrently
from curbcast.sources.csv_files import CsvFolder, CsvSchema
from curbcast.sources.inputs import Inputs
from curbcast.sources.line_archive import restore_csv_folder
from curbcast.sources.scratch import materialize, create_scratch_folder
from curbcast.sources.table_set import TableSet

# Maps each top-level source folder to the table that archives its raw CSV lines.
CSV_ARCHIVE_TABLES = {"taxi": "trip_csv_lines", "weather": "weather_csv_lines"}


def union_by_grain(tables: dict[Grain, DataFrame]) -> DataFrame:
    """Union the area and city tables, labeling rows with a `grain` column."""
    return union_tables({grain.name: df for grain, df in tables.items()}, "grain")


def union_by_dataset(history_store: TableSet, forecast_store: TableSet) -> DataFrame:
    """Union the history and forecast tables, labeling rows with a `dataset` column. All area IDs are strings."""
    forecasts = read_forecasts(forecast_store)
    forecasts[AREA] = forecasts[AREA].withColumn(
        "comm_pick", col("comm_pick").cast("string")
    )
    tables_by_kind = {"history": read_history(history_store), "forecast": forecasts}
    tables = {
        f"{grain.name}_{kind}": df
        for kind in tables_by_kind
        for grain, df in tables_by_kind[kind].items()
    }
    return union_tables(tables, "dataset").select(
        "dataset", *AREA_BUCKET, *POINT_COLUMNS, *MEASURES
    )


class Workspace(Inputs):
    """Provides a folder's input tables, common derived DataFrames, and scratch space for results."""

    def new_store(self, label: str) -> TableSet:
        """Create an empty `TableSet` in scratch space."""
        return TableSet(self.spark, create_scratch_folder(self.spark, label))

    def csv_schema(self, source: str) -> CsvSchema:
        """Return the schema of the `taxi` or `weather` files."""
        return CsvSchema.from_table(self.read("csv_schemas"), source)

    def csv_files(self, source: str, predicate: Column | None = None) -> CsvFolder:
        """Restore the archived `taxi` or `weather` files to scratch space, optionally filtered by `predicate`."""
        lines_df = self.read(CSV_ARCHIVE_TABLES[source]).filter(
            lit(True) if predicate is None else predicate
        )
        return restore_csv_folder(
            lines_df,
            source,
            self.csv_schema(source),
            create_scratch_folder(self.spark, "files"),
        )

    def trip_and_weather_files(self) -> list[CsvFolder]:
        """Restore the trip and weather CSV files concurrently."""
        return run_concurrently(
            self.spark,
            lambda: self.csv_files("taxi"),
            lambda: self.csv_files("weather"),
        )

    def rides(self) -> DataFrame:
        """Return the cleaned trips."""
        return clean_rides(self.read("trips"))

    def reports(self) -> DataFrame:
        """Return the city's binned weather reports."""
        return bin_reports(self.read("weather_obs"))

    def hours(self, grain: Grain) -> DataFrame:
        """Return the hourly metrics at the given grain."""
        return compute_hourly_metrics(self.rides(), grain)

    def area_facts(self) -> DataFrame:
        """Return the hourly area metrics joined to their weather buckets."""
        return with_weather(self.hours(AREA), self.reports())

    def area_id_facts(self) -> DataFrame:
        """Return `area_facts` with pickup areas normalized to integer IDs before aggregation."""
        return with_weather(
            compute_hourly_metrics(with_area_ids(self.rides()), AREA), self.reports()
        )

    def points(self) -> DataFrame:
        """The points of all usable weather responses."""
        return extract_forecast_points(self.read("forecast_payloads"))

    def newest_points(self, rules: PointRules = DEFAULT_POINT_RULES) -> DataFrame:
        """The points of the newest usable weather response."""
        return newest_points(self.read("forecast_payloads"), rules)

    def history_store(self, *grains: Grain) -> TableSet:
        """Build the history tables for the given grains and return their store."""
        store = self.new_store("history")
        build_history(self.read("trips"), self.read("weather_obs"), store, grains)
        return store

    def history(self, grain: Grain) -> DataFrame:
        """Build and store one history table, and read it back."""
        return self.history_store(grain).read(grain.history_table)

    def points_and_history(self, grain: Grain) -> list[DataFrame]:
        """Materialize the inputs for scoring archived forecasts: all forecast points and one history table."""
        return run_concurrently(
            self.spark,
            lambda: materialize(self.points(), "points"),
            lambda: self.history(grain),
        )

    def forecast_store(self, *grains: Grain) -> TableSet:
        """Build the history, publish the latest forecasts for the given grains, and return the forecast store."""
        points_df, history_store = run_concurrently(
            self.spark, self.newest_points, lambda: self.history_store(*grains)
        )
        forecast_store = self.new_store("forecast")
        publish_points(points_df, history_store, forecast_store, grains)
        return forecast_store

    def forecasts(self, *grains: Grain) -> dict[Grain, DataFrame]:
        """Build a new `forecast_store` and return its tables keyed by grain."""
        return read_forecasts(self.forecast_store(*grains), grains)

    def forecast(self, grain: Grain) -> DataFrame:
        """Build and return the forecast for a single grain."""
        return self.forecasts(grain)[grain]
