"""Publish the forecast tables `area_forecast` and `city_forecast`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from curbcast.jobs.history import ensure_history
from curbcast.model import CITY, DEFAULT_RULES, GRAINS, MEASURES, Grain, Rules
from curbcast.plans.forecast import POINT_COLUMNS, score, filter_history_by_range
from curbcast.plans.points import (
    DEFAULT_POINT_RULES,
    LIMIT_COLUMNS,
    PointRules,
    newest_points,
)
from curbcast.sources.csv_files import CsvFolder
from curbcast.sources.database import Database
from curbcast.sources.table_set import Snapshot, TableSet

# Forecast column types. Columns not listed here are doubles.
_COLUMN_TYPES = {
    "payload_id": "bigint",
    "step": "int",
    "time": "timestamp_ntz",
    "comm_pick": "int",
    "avged_over": "bigint",
}


def build_forecast_tables(
    points: DataFrame, history: Snapshot, grains: Sequence[Grain] = GRAINS
) -> dict[str, DataFrame]:
    """Return forecast tables by name for one response's points, reading only the history within its bounds."""
    bounds = points.select(*LIMIT_COLUMNS).first()
    return {
        grain.forecast_table: score(
            points,
            filter_history_by_range(history.read(grain.history_table), *bounds),
            grain,
        )
        for grain in grains
    }


def publish_points(
    points: DataFrame,
    history_store: TableSet,
    forecast_store: TableSet,
    grains: Sequence[Grain] = GRAINS,
    only_if_newer: bool = False,
) -> bool:
    """Score one response's points against the stored history, and atomically overwrite the forecast tables.

    Return whether a forecast was published. The previous forecast is kept if `points` is empty, or if
    `only_if_newer` is set and the response is not newer than the published one.
    """
    first_point = points.first()
    if first_point is None:
        return False
    response_version = [first_point.issued_at.isoformat(), first_point.payload_id]
    if only_if_newer and response_version <= forecast_store.snapshot().notes.get(
        "edition", []
    ):
        return False

    with forecast_store.update() as update:
        update.replace(build_forecast_tables(points, history_store.snapshot(), grains))
        update.notes["edition"] = response_version
    return True


def publish_forecast(
    responses: DataFrame,
    history_store: TableSet,
    forecast_store: TableSet,
    rules: PointRules = DEFAULT_POINT_RULES,
) -> bool:
    """Publish a forecast from the latest valid response, and return whether one was found."""
    return publish_points(
        newest_points(responses, rules), history_store, forecast_store
    )


def bootstrap_pipeline(
    trip_files: CsvFolder,
    weather_files: CsvFolder,
    responses: DataFrame,
    history_store: TableSet,
    forecast_store: TableSet,
    rules: Rules = DEFAULT_RULES,
    point_rules: PointRules = DEFAULT_POINT_RULES,
) -> bool:
    """Run the initial load: build the history, then publish a forecast from it.

    A run interrupted between the two stages resumes at the second.
    """
    ensure_history(trip_files, weather_files, history_store, rules)
    return publish_forecast(responses, history_store, forecast_store, point_rules)


def read_forecasts(
    forecast_store: TableSet, grains: Sequence[Grain] = GRAINS
) -> dict[Grain, DataFrame]:
    """Read the forecast tables from one snapshot. Tables that have not been published yet are returned empty."""
    snapshot = forecast_store.snapshot()

    def read_or_empty(grain: Grain) -> DataFrame:
        if grain.forecast_table in snapshot:
            return snapshot.read(grain.forecast_table)
        columns = (*POINT_COLUMNS, *grain.keys, *MEASURES)
        null_exprs = [
            f"cast(NULL AS {_COLUMN_TYPES.get(name, 'double')}) AS {name}"
            for name in columns
        ]
        return forecast_store.spark.range(0).selectExpr(*null_exprs)

    return {grain: read_or_empty(grain) for grain in grains}


def export_forecasts(forecast_store: TableSet, database: Database) -> None:
    """Overwrite both database forecast tables in one transaction. Existing rows are kept if nothing is published."""
    tables = {
        grain.forecast_table: df for grain, df in read_forecasts(forecast_store).items()
    }
    if tables[CITY.forecast_table].isEmpty():
        database.create_missing(tables)
    else:
        database.replace_together(tables)


def read_exported_forecasts(database: Database) -> dict[Grain, DataFrame]:
    """Read both forecast tables from the database.

    Each table holds one response and is read with a single statement, so it reflects a single commit.
    """
    return {grain: database.read(grain.forecast_table) for grain in GRAINS}
