"""Gap-based sessionization of intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor

from curbcast.functions.aggregates import sum_columns


def merge_intervals(
    intervals: DataFrame, by: Sequence[str], gap: int, totals: Sequence[str]
) -> DataFrame:
    """Return one row per session, with its earliest `begins`, its latest `ends` and the sums of `totals`.

    `begins` and `ends` must be integers with `begins <= ends`. An interval starts a new session if it begins
    more than `gap` after the latest preceding end. Sessions are themselves intervals, so stored sessions can
    be merged with late-arriving rows.

    Intervals that begin in the same slot of length `gap` always share a session. They are pre-aggregated before
    the shuffle, so the window processes at most one row per slot, even for hot keys.
    """
    aggregates = [
        F.min("begins").alias("begins"),
        F.max("ends").alias("ends"),
        *sum_columns(totals),
    ]
    slots = intervals.groupBy(
        *by, floor(col("begins") / max(gap, 1)).alias("_slot")
    ).agg(*aggregates)

    window = Window.partitionBy(*by).orderBy("_slot")
    latest_end = F.max("ends").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        slots.withColumn("_opens", col("begins") > latest_end + gap)
        .withColumn(
            "_session",
            count_if("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*by, "_session")
        .agg(*aggregates)
        .drop("_session")
    )
