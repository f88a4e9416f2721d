"""Display labels for the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    date_format,
    format_number,
    lit,
    to_date,
    when,
)

# Display names of the metrics available on the map.
METRIC_LABELS = {
    "d_mile": "$/mile",
    "d_min": "$/driving minute",
    "d_ride": "$/ride",
    "rides": "rides/hour",
}


def _format_day_and_hour(time_column: str, day_pattern: str) -> Column:
    """Format the day and hour. The hour is built manually because `date_format` would shift it in a DST gap."""
    hour = F.hour(time_column)
    hour_12 = ((hour + 11) % 12 + 1).cast("string")
    am_pm = when(hour < 12, "AM").otherwise("PM")
    return concat(
        date_format(to_date(time_column), day_pattern),
        lit(" "),
        hour_12,
        lit(" "),
        am_pm,
    )


def short_time_label(time_column: str) -> Column:
    """Format a timestamp like `Sun 3 PM`."""
    return _format_day_and_hour(time_column, "EEE")


def long_time_label(time_column: str) -> Column:
    """Format a timestamp like `Sunday, 3 PM`."""
    return _format_day_and_hour(time_column, "EEEE,")


def dated_time_label(time_column: str) -> Column:
    """Format a timestamp like `Jan 7, 3 PM`."""
    return _format_day_and_hour(time_column, "MMM d,")


def map_caption(metric_column: str, time_column: str) -> Column:
    """Build a map caption like `Showing predicted $/mile for Sunday, 3 PM`."""
    labels = create_map(*[lit(text) for pair in METRIC_LABELS.items() for text in pair])
    return concat(
        lit("Showing predicted "),
        labels[col(metric_column)],
        lit(" for "),
        long_time_label(time_column),
    )


def hover_summary() -> Column:
    """Format the four map metrics as HTML lines, rounding half to even. Return null if any metric is null."""
    parts = []
    for metric, unit in (
        ("d_mile", "/mile"),
        ("d_min", "/minute"),
        ("d_ride", "/ride"),
    ):
        parts += [lit("<br>$"), format_number(metric, 2), lit(unit)]
    return concat(*parts, lit("<br>"), format_number("rides", 0), lit(" rides/hour"))
