"""Monthly pipeline: load one year's downloaded CSV files and update the input tables, both histories and both forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from curbcast.jobs.forecast import publish_forecast
from curbcast.jobs.incremental import initialize_history, update_history
from curbcast.jobs.reloads import TRIPS, WEATHER, replace_years
from curbcast.model import DEFAULT_RULES, Rules
from curbcast.plans.points import DEFAULT_POINT_RULES, PointRules
from curbcast.sources.csv_files import CsvFolder
from curbcast.sources.table_set import TableSet


def run_initial_load(
    trips: DataFrame,
    observations: DataFrame,
    inputs: TableSet,
    history: TableSet,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Write trips and weather partitioned by `file_year`, and initialize the history for incremental updates."""
    replace_years({TRIPS: trips, WEATHER: observations}, inputs)
    snapshot = inputs.snapshot()
    initialize_history(snapshot.read(TRIPS), snapshot.read(WEATHER), history, rules)


def _align_to_stored_schema(
    files: CsvFolder, year: int, stored_df: DataFrame
) -> DataFrame:
    """Read the files with the stored table's columns, setting `file_year` to `year` regardless of row dates."""
    df = files.read().withColumn("file_year", lit(year))
    return (
        stored_df.limit(0)
        .unionByName(df, allowMissingColumns=True)
        .select(*stored_df.columns)
    )


def process_download(
    year: int,
    trip_files: CsvFolder,
    weather_files: CsvFolder,
    responses: DataFrame,
    inputs: TableSet,
    history: TableSet,
    published: TableSet,
    rules: Rules = DEFAULT_RULES,
    point_rules: PointRules = DEFAULT_POINT_RULES,
) -> bool:
    """Overwrite one year of input, update both histories, and publish. Return whether a forecast was produced.

    An empty source overwrites nothing, and trips from other years are not read. Each of the three stages
    is a single idempotent commit, so an interrupted run can safely be retried.
    """
    old_snapshot = inputs.snapshot()
    files = {TRIPS: trip_files, WEATHER: weather_files}
    replace_years(
        {
            table: _align_to_stored_schema(files[table], year, old_snapshot.read(table))
            for table in files
        },
        inputs,
    )
    snapshot = inputs.snapshot()
    update_history(
        snapshot.read(TRIPS, [str(year)]),
        snapshot.read(WEATHER, [str(year)]),
        history,
        rules,
    )
    return publish_forecast(responses, history, published, point_rules)
