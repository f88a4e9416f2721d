"""Bin and count the hourly reports from the city's weather station."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, hour

from curbcast.functions.bins import HISTORY_BINS
from curbcast.functions.clock import floor_hour, iso_weekday
from curbcast.model import DEFAULT_RULES, Rules


def bin_reports(observations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Select the station's hourly reports and add the truncated hour `timernd` and bucket columns.

    Null precipitation is treated as dry, and null temperatures stay null. Reports are not deduplicated.
    """
    return (
        observations.filter(
            (col("station") == rules.station) & (col("report") == rules.report)
        )
        .select("date", "tdry", "precip")
        .fillna(0, subset=["precip"])
        .withColumns(
            {
                "timernd": floor_hour("date"),
                **HISTORY_BINS.columns(),
                "day": iso_weekday("date"),
                "hour": hour("date"),
            }
        )
    )


def count_reports(reports: DataFrame, weather_columns: Sequence[str] = ()) -> DataFrame:
    """Count the `reports` per hour `timernd` and distinct combination of `weather_columns`.

    Joining to these counts and using them as weights gives the same results as joining to the raw reports,
    without the join fan-out from duplicate reports.
    """
    return (
        reports.filter("date IS NOT NULL")
        .groupBy("timernd", *weather_columns)
        .agg(count("*").alias("reports"))
    )
