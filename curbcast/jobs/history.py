"""Build, refresh and export the history tables `areahistory` and `cityhistory`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from curbcast.jobs.reloads import TRIPS, WEATHER, replace_years
from curbcast.model import DEFAULT_RULES, GRAINS, Grain, Rules
from curbcast.plans.forecast import filter_history_by_range
from curbcast.plans.history import build_histories
from curbcast.plans.trips import clean_rides
from curbcast.plans.weather import bin_reports
from curbcast.sources.csv_files import CsvFolder
from curbcast.sources.database import Database
from curbcast.sources.table_set import TableSet


def build_history(
    trips: DataFrame,
    observations: DataFrame,
    history_store: TableSet,
    grains: Sequence[Grain] = GRAINS,
    rules: Rules = DEFAULT_RULES,
    source: str | None = None,
) -> None:
    """Atomically overwrite the history tables, scanning the trips once. `source` is saved as snapshot metadata."""
    tables = build_histories(
        clean_rides(trips, rules), bin_reports(observations, rules), grains
    )
    with history_store.update() as update:
        update.replace({grain.history_table: df for grain, df in tables.items()})
        update.notes["source"] = source


def build_history_from_files(
    trip_files: CsvFolder,
    weather_files: CsvFolder,
    history_store: TableSet,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Build both history tables from the source CSV files. This is the main batch job."""
    build_history(trip_files.read(), weather_files.read(), history_store, rules=rules)


def ensure_history(
    trip_files: CsvFolder,
    weather_files: CsvFolder,
    history_store: TableSet,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Build the history, unless it was already built from the same files, schemas and rules."""
    fingerprint = f"{trip_files.fingerprint()} {weather_files.fingerprint()} {rules}"
    if history_store.snapshot().notes.get("source") != fingerprint:
        build_history(
            trip_files.read(),
            weather_files.read(),
            history_store,
            rules=rules,
            source=fingerprint,
        )


def refresh_history(
    trip_download: DataFrame,
    weather_download: DataFrame,
    input_store: TableSet,
    history_store: TableSet,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Run the monthly refresh: overwrite the downloaded years' input partitions, then fully rebuild the history."""
    replace_years({TRIPS: trip_download, WEATHER: weather_download}, input_store)
    snapshot = input_store.snapshot()
    build_history(
        snapshot.read(TRIPS), snapshot.read(WEATHER), history_store, rules=rules
    )


def read_history(history_store: TableSet) -> dict[Grain, DataFrame]:
    """Read both history tables from the same snapshot."""
    snapshot = history_store.snapshot()
    return {grain: snapshot.read(grain.history_table) for grain in GRAINS}


def export_history(tables: Mapping[Grain, DataFrame], database: Database) -> None:
    """Overwrite the database's history tables with the stored history in one transaction."""
    database.replace_together({grain.history_table: df for grain, df in tables.items()})


def read_exported_history(
    database: Database,
    day_min: int = 1,
    day_max: int = 7,
    trnd_min: float = -100.0,
    trnd_max: float = 200.0,
) -> dict[Grain, DataFrame]:
    """Read both history tables with one partition per weekday, pushing the range filters down to the database."""
    bounds = (day_min, day_max, trnd_min, trnd_max)
    partition_spec = ("day", range(1, 8))
    return {
        grain: filter_history_by_range(
            database.read(grain.history_table, partition_spec), *bounds
        )
        for grain in GRAINS
    }
