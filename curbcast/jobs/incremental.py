"""Incrementally update both history tables after a reload, without rescanning trips from other years.

Distinct cab counts are not additive across files, and one hour's trips can span several yearly files.
Intermediate tables are therefore stored alongside the history and committed in the same version:

* `cab_hours`: partial aggregates per file year, hour, area and cab, from which any hour can be recomputed;
* `area_hours`, `city_hours`: hourly metrics partitioned by calendar year, so a reload recomputes only the affected
  hours and rewrites only their partitions;
* `weather`: reports partitioned by file year, since revised weather reassigns whole hours to different buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, year

from curbcast.functions.clock import month_start
from curbcast.jobs.ingest import WEATHER_FIELDS
from curbcast.jobs.reloads import WEATHER
from curbcast.model import (
    AREA,
    AREA_HOURS,
    CAB_HOURS,
    CITY,
    CITY_HOURS,
    DEFAULT_RULES,
    Rules,
)
from curbcast.plans.history import compute_bucket_means, diff_histories
from curbcast.plans.hourly import (
    aggregate_cab_hours,
    rollup_metrics_by_grain,
    with_weather,
)
from curbcast.plans.trips import clean_rides
from curbcast.plans.weather import bin_reports
from curbcast.sources.scratch import materialize_lookup
from curbcast.sources.table_set import (
    WHOLE_TABLE,
    Snapshot,
    TableSet,
    Update,
    collect_partition_names,
)

_HOURLY_TABLES = {AREA: AREA_HOURS, CITY: CITY_HOURS}


def _overwrite_years(
    update: Update,
    trips: DataFrame,
    observations: DataFrame,
    rules: Rules,
    years: Sequence[str] = (),
) -> None:
    """Overwrite the cab-hour and weather partitions for the file years in the input.

    Cab-hour partitions listed in `years` are cleared even if the input has no rides for them.
    """
    file_year = col("file_year")
    rides = clean_rides(trips, rules).filter("startrnd IS NOT NULL")
    cab_hours = aggregate_cab_hours(rides, ["file_year", *AREA.keys]).withColumn(
        "month", month_start("startrnd")
    )
    update.replace_partitions(
        CAB_HOURS, cab_hours, file_year, covering=years, order_by=["month"]
    )
    update.replace_partitions(
        WEATHER, observations.select("file_year", *WEATHER_FIELDS), file_year
    )


def _build_hourly_tables(cab_hours: DataFrame) -> dict[str, DataFrame]:
    return {
        _HOURLY_TABLES[grain]: df
        for grain, df in rollup_metrics_by_grain(cab_hours).items()
    }


def _build_history_tables(snapshot: Snapshot, rules: Rules) -> dict[str, DataFrame]:
    reports = bin_reports(snapshot.read(WEATHER), rules)
    return {
        grain.history_table: compute_bucket_means(
            with_weather(snapshot.read(hourly_table), reports), grain
        )
        for grain, hourly_table in _HOURLY_TABLES.items()
    }


def initialize_history(
    trips: DataFrame,
    observations: DataFrame,
    store: TableSet,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Build the initial history and the intermediate tables needed for updates, replacing any existing ones."""
    with store.update() as update:
        for table in (CAB_HOURS, WEATHER, *_HOURLY_TABLES.values()):
            update.drop(table)
        _overwrite_years(update, trips, observations, rules)
        update.replace_partitions_together(
            _build_hourly_tables(update.read(CAB_HOURS)), year("startrnd")
        )
        update.replace(_build_history_tables(update, rules))
        update.notes.pop("source", None)


def update_history(
    trip_download: DataFrame,
    weather_download: DataFrame,
    store: TableSet,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Apply a reload of complete file years to the stored history, and return a diff of the area buckets.

    Cab hours from other file years are read only for months with rides in the old or new data of the reloaded years.
    """
    old_snapshot = store.snapshot()
    with store.update() as update:
        years = collect_partition_names(trip_download, col("file_year"))
        _overwrite_years(update, trip_download, weather_download, rules, years)
        old_and_new_hours = old_snapshot.read(CAB_HOURS, years).unionByName(
            update.read(CAB_HOURS, years)
        )
        affected_hours = materialize_lookup(
            old_and_new_hours.select("month", "startrnd").distinct(), "touched-hours"
        )
        affected_months = collect_partition_names(affected_hours, col("month"))
        month_filter = col("month").isin(
            [lit(month).cast("date") for month in affected_months]
        )
        # Unpartitioned hourly tables are partitioned by year on their first update.
        affected_partitions = [
            WHOLE_TABLE,
            *{str(date.fromisoformat(month).year) for month in affected_months},
        ]

        cab_hours = (
            update.read(CAB_HOURS)
            .filter(month_filter)
            .join(affected_hours, "startrnd", "semi")
        )
        hourly_tables = {
            table: old_snapshot.read(table, affected_partitions)
            .join(affected_hours, "startrnd", "anti")
            .unionByName(df)
            for table, df in _build_hourly_tables(cab_hours).items()
        }
        update.replace_partitions_together(
            hourly_tables, year("startrnd"), covering=affected_partitions
        )
        update.replace(_build_history_tables(update, rules))
        update.notes.pop("source", None)
    return diff_histories(
        old_snapshot.read(AREA.history_table), update.read(AREA.history_table)
    )
