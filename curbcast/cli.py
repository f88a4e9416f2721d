"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from curbcast.functions.bins import FORECAST_BINS, HISTORY_BINS
from curbcast.jobs import (
    dashboard,
    forecast,
    history,
    incremental,
    ingest,
    monthly,
    reloads,
)
from curbcast.model import CITY, DEFAULT_RULES, Rules
from curbcast.plans.audits import validate_lines
from curbcast.plans.points import PointRules
from curbcast.queries.catalog import QUERIES
from curbcast.queries.workspace import CSV_ARCHIVE_TABLES
from curbcast.session import create_session
from curbcast.sources.csv_files import CsvFolder, CsvSchema
from curbcast.sources.database import SETTINGS_PREFIX, Database
from curbcast.sources.inputs import Inputs
from curbcast.sources.line_archive import archive_lines
from curbcast.sources.responses import read_response_files, stream_response_files
from curbcast.sources.table_set import TableSet
from curbcast.streaming import forecasts as forecast_streams
from curbcast.streaming import service
from curbcast.streaming import trips as trip_streams

_OPTIONS = {
    "tables": {
        "required": True,
        "help": "folder of input tables, each called <table>.parquet",
    },
    "files": {
        "required": True,
        "help": "folder whose subfolders taxi/ and weather/ hold the CSV files",
    },
    "year": {
        "required": True,
        "type": int,
        "help": "the year that the download replaces",
    },
    "trip-files": {
        "required": True,
        "help": "the downloaded CSV file of trips, or a folder of them",
    },
    "weather-files": {
        "required": True,
        "help": "the downloaded CSV file of weather reports, or a folder of them",
    },
    "schemas": {
        "required": True,
        "help": "folder with the descriptors taxi_schema.csv and weather_schema.csv",
    },
    "responses": {
        "required": True,
        "help": "folder with one .json file per weather response",
    },
    "inputs": {"required": True, "help": "folder of the stored trips and weather"},
    "history": {"required": True, "help": "folder of the stored history tables"},
    "published": {"required": True, "help": "folder of the published forecast tables"},
    "out": {"required": True, "help": "folder for the result"},
    "store": {"required": True, "help": "folder of any stored tables"},
    "name": {
        "required": True,
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "interval": {
        "default": forecast_streams.REFRESH_INTERVAL,
        "help": "time between batches (%(default)s)",
    },
    "once": {"action": "store_true", "help": "work off what has landed, then stop"},
    "cab-buckets": {
        "type": int,
        "default": trip_streams.CAB_BUCKETS,
        "help": "partitions per date (%(default)s)",
    },
    "station": {
        "default": DEFAULT_RULES.station,
        "help": "the city's weather station (%(default)s)",
    },
    "max-total": {
        "type": float,
        "default": DEFAULT_RULES.max_total,
        "help": "outlier limit (%(default)s)",
    },
    "history-bins": {
        "action": "store_true",
        "help": "bin forecast weather by the rules of the history",
    },
    "precip-scale": {
        "type": float,
        "default": 1.0,
        "help": "turns the responses' rain into inches (%(default)s)",
    },
}
_DOWNLOAD_OPTIONS = ("year", "trip-files", "weather-files", "schemas")
_POINT_RULE_OPTIONS = ("history-bins", "precip-scale")
_RULE_OPTIONS = ("station", "max-total")
_TRIGGER_OPTIONS = ("interval", "once")


class Run:
    """Holds the SparkSession for one invocation and builds job arguments from its parsed options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    @property
    def tables(self) -> Inputs:
        return Inputs(self.spark, self.options.tables)

    @property
    def rules(self) -> Rules:
        return Rules(max_total=self.options.max_total, station=self.options.station)

    @property
    def point_rules(self) -> PointRules:
        return PointRules(
            HISTORY_BINS if self.options.history_bins else FORECAST_BINS,
            self.options.precip_scale,
        )

    @property
    def interval(self) -> str | None:
        return None if self.options.once else self.options.interval

    @property
    def database(self) -> Database:
        database = Database.from_settings(self.spark)
        if database is None:
            raise SystemExit(f"set {SETTINGS_PREFIX}url to the database's JDBC address")
        return database

    def store(self, option: str) -> TableSet:
        return TableSet(self.spark, getattr(self.options, option))

    def files(self, dataset: str, path: str | None = None) -> CsvFolder:
        schema = CsvSchema.from_file(
            self.spark, f"{self.options.schemas}/{dataset}_schema.csv"
        )
        return CsvFolder(self.spark, path or f"{self.options.files}/{dataset}", schema)

    def responses(self) -> DataFrame:
        return read_response_files(self.spark, self.options.responses)

    def response_stream(self) -> DataFrame:
        return stream_response_files(self.spark, self.options.responses)


_COMMANDS: list[tuple[Callable[[Run], None], Sequence[str]]] = []


def _register_command(*options: str):
    """Register a function as a subcommand with the given options. Its docstring is used as the help text."""

    def register(handler: Callable[[Run], None]) -> Callable[[Run], None]:
        _COMMANDS.append((handler, options))
        return handler

    return register


def _require_publication(was_published: bool) -> None:
    if not was_published:
        raise SystemExit("no usable weather response; the previous forecast stays")


@_register_command(
    "files",
    "schemas",
    "responses",
    "history",
    "published",
    *_RULE_OPTIONS,
    *_POINT_RULE_OPTIONS,
)
def install(run: Run) -> None:
    """Build the history from CSV files, then publish the initial forecast."""
    files = (run.files("taxi"), run.files("weather"))
    stores = (run.store("history"), run.store("published"))
    _require_publication(
        forecast.bootstrap_pipeline(
            *files, run.responses(), *stores, run.rules, run.point_rules
        )
    )


@_register_command("files", "schemas", "history", *_RULE_OPTIONS)
def build_history(run: Run) -> None:
    """Build both history tables from CSV files."""
    history.build_history_from_files(
        run.files("taxi"), run.files("weather"), run.store("history"), run.rules
    )


@_register_command("responses", "history", "published", *_POINT_RULE_OPTIONS)
def publish_forecast(run: Run) -> None:
    """Publish the forecast for the newest usable weather response."""
    stores = run.store("history"), run.store("published")
    _require_publication(
        forecast.publish_forecast(run.responses(), *stores, run.point_rules)
    )


@_register_command("published", "out")
def prepare_dashboard(run: Run) -> None:
    """Build the dashboard's time series, time selector and map frames from the published forecast."""
    dashboard.prepare_dashboard(run.store("published"), run.store("out"))


@_register_command("tables", "inputs")
def store_inputs(run: Run) -> None:
    """Store the trips and weather_obs tables partitioned by year, ready for monthly refreshes."""
    initial_tables = {
        reloads.TRIPS: run.tables.read("trips"),
        reloads.WEATHER: run.tables.read("weather_obs"),
    }
    reloads.replace_years(initial_tables, run.store("inputs"))


@_register_command("tables", "inputs", "history", *_RULE_OPTIONS)
def refresh_history(run: Run) -> None:
    """Overwrite the matching input partitions with trip_reload and weather_reload, and rebuild the history."""
    downloads = run.tables.read("trip_reload"), run.tables.read("weather_reload")
    history.refresh_history(
        *downloads, run.store("inputs"), run.store("history"), run.rules
    )


@_register_command("tables", "history", *_RULE_OPTIONS)
def start_area_history(run: Run) -> None:
    """Initialize the area and city history from trips and weather_obs for incremental updates by year."""
    initial_tables = run.tables.read("trips"), run.tables.read("weather_obs")
    incremental.initialize_history(*initial_tables, run.store("history"), run.rules)


@_register_command("tables", "history", *_RULE_OPTIONS)
def update_area_history(run: Run) -> None:
    """Incrementally update the area and city history from trip_reload and weather_reload."""
    downloads = run.tables.read("trip_reload"), run.tables.read("weather_reload")
    incremental.update_history(*downloads, run.store("history"), run.rules).groupBy(
        "action"
    ).count().show()


@_register_command(
    *_DOWNLOAD_OPTIONS,
    "responses",
    "inputs",
    "history",
    "published",
    *_RULE_OPTIONS,
    *_POINT_RULE_OPTIONS,
)
def take_download(run: Run) -> None:
    """Overwrite one year of the stored inputs from CSV files, update the history, and publish the forecast."""
    files = run.files("taxi", run.options.trip_files), run.files(
        "weather", run.options.weather_files
    )
    stores = map(run.store, ("inputs", "history", "published"))
    was_published = monthly.process_download(
        run.options.year, *files, run.responses(), *stores, run.rules, run.point_rules
    )
    _require_publication(was_published)


@_register_command("tables", "inputs")
def merge_trips(run: Run) -> None:
    """Upsert trip_reload by id into the deduplicated trips, initializing them from the trips table if needed."""
    store = run.store("inputs")
    if reloads.UNIQUE_TRIPS not in store.snapshot():
        reloads.merge_trips(run.tables.read("trips"), store)
    reloads.merge_trips(run.tables.read("trip_reload"), store)


@_register_command("history")
def export_history(run: Run) -> None:
    """Export the history to the database specified in the Spark configuration."""
    history.export_history(history.read_history(run.store("history")), run.database)


@_register_command("published")
def export_forecast(run: Run) -> None:
    """Export the published forecast to the database specified in the Spark configuration."""
    forecast.export_forecasts(run.store("published"), run.database)


@_register_command("files", "schemas", "out")
def ingest_files(run: Run) -> None:
    """Load the trip and weather CSV files into typed tables."""
    ingest.ingest_trips(run.files("taxi"), run.store("out"))
    ingest.ingest_weather(run.files("weather"), run.store("out"))


@_register_command("files", "schemas", "out")
def audit_files(run: Run) -> None:
    """Validate every line of the source files against its schema, and quarantine invalid lines."""
    validated_dfs = [
        validate_lines(
            archive_lines(run.spark, run.options.files, dataset),
            dataset,
            run.files(dataset).schema,
        )
        for dataset in CSV_ARCHIVE_TABLES
    ]
    ingest.audit_files(validated_dfs, run.store("out"))


@_register_command("responses", "out")
def validate_responses(run: Run) -> None:
    """Assign a validation status to every weather response, and quarantine invalid responses."""
    ingest.validate_responses(run.responses(), run.store("out"))


@_register_command(
    "responses", "history", "published", *_TRIGGER_OPTIONS, *_POINT_RULE_OPTIONS
)
def stream_forecasts(run: Run) -> None:
    """Refresh the published forecast as weather responses arrive."""
    forecast_streams.refresh_forecasts(
        run.response_stream(),
        run.store("history"),
        run.store("published"),
        run.interval,
        run.point_rules,
    ).awaitTermination()


@_register_command(
    "tables",
    "responses",
    "out",
    *_TRIGGER_OPTIONS,
    *_RULE_OPTIONS,
    *_POINT_RULE_OPTIONS,
)
def stream_service(run: Run) -> None:
    """Update both histories and both forecasts as trips, weather_obs and weather responses arrive."""
    sources = (
        run.tables.stream("trips"),
        run.tables.stream("weather_obs"),
        run.response_stream(),
    )
    service.serve(
        *sources, run.store("out"), run.interval, run.rules, run.point_rules
    ).awaitTermination()


@_register_command(
    "responses", "history", "out", *_TRIGGER_OPTIONS, *_POINT_RULE_OPTIONS
)
def stream_latest_predictions(run: Run) -> None:
    """Maintain the latest city prediction for each hour."""
    city_history = run.store("history").read(CITY.history_table)
    forecast_streams.maintain_latest_predictions(
        run.response_stream(),
        city_history,
        run.store("out"),
        run.interval,
        run.point_rules,
    ).awaitTermination()


@_register_command(
    "responses",
    "tables",
    "out",
    *_TRIGGER_OPTIONS,
    *_RULE_OPTIONS,
    *_POINT_RULE_OPTIONS,
)
def stream_forecast_errors(run: Run) -> None:
    """Join the stream of forecast points with the weather_obs stream."""
    observations = run.tables.stream("weather_obs")
    forecast_streams.join_with_observations(
        run.response_stream(),
        observations,
        run.options.out,
        run.interval,
        run.rules,
        run.point_rules,
    ).awaitTermination()


@_register_command("files", "schemas", "out", *_TRIGGER_OPTIONS, *_RULE_OPTIONS)
def stream_rides(run: Run) -> None:
    """Append cleaned rides as trip CSV files arrive."""
    trip_streams.ingest_rides(
        run.files("taxi").stream(), run.options.out, run.interval, run.rules
    ).awaitTermination()


@_register_command("tables", "out", *_TRIGGER_OPTIONS)
def stream_distinct_trips(run: Run) -> None:
    """Append deduplicated rows from the trips and trip_reload streams."""
    trips = run.tables.stream("trips").unionByName(run.tables.stream("trip_reload"))
    trip_streams.deduplicate_trips(
        trips, run.options.out, run.interval
    ).awaitTermination()


@_register_command("tables", "out", *_TRIGGER_OPTIONS, *_RULE_OPTIONS)
def stream_area_hours(run: Run) -> None:
    """Update the hourly area metrics as trips arrive."""
    trips = run.tables.stream("trips")
    trip_streams.maintain_area_hours(
        trips, run.store("out"), run.interval, run.rules
    ).awaitTermination()


@_register_command("tables", "out", *_TRIGGER_OPTIONS, *_RULE_OPTIONS)
def stream_area_history(run: Run) -> None:
    """Update the area and city history as trips arrive."""
    sources = run.tables.stream("trips"), run.tables.read("weather_obs")
    trip_streams.maintain_area_history(
        *sources, run.store("out"), run.interval, run.rules
    ).awaitTermination()


@_register_command("tables", "out", "cab-buckets", *_TRIGGER_OPTIONS, *_RULE_OPTIONS)
def stream_shifts(run: Run) -> None:
    """Update cab shifts as trips arrive."""
    trip_streams.maintain_shifts(
        run.tables.stream("trips"),
        run.store("out"),
        run.interval,
        run.rules,
        run.options.cab_buckets,
    ).awaitTermination()


@_register_command("name", "tables", "out")
def query(run: Run) -> None:
    """Run a predefined query, and write its result to a new Parquet directory."""
    QUERIES[run.options.name](run.spark, run.options.tables).write.parquet(
        run.options.out
    )


@_register_command("store")
def list_unused(run: Run) -> None:
    """Print the data directories that the latest snapshot no longer references."""
    for folder in run.store("store").unused_folders():
        print(folder)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="curbcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, options in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    args.action(Run(create_session(f"curbcast {args.command}"), args))
