"""Cab wait times between consecutive fares.

Finding each ride's successor directly would sort all of a cab's rides in one task. Instead, rides are first linked
within time slots too short to contain a shift gap. This resolves all but the last ride of each slot, leaving one summary
row per slot: its first pickup, last drop-off and maximum end time. Trip ids are only used to sort within a slot, so
they are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    floor,
    hour,
    lead,
    sha2,
    unhex,
)

from curbcast.functions.aggregates import weighted_mean
from curbcast.functions.clock import floor_hour, from_epoch_seconds, iso_weekday
from curbcast.operators.combine import repartition_across_cores
from curbcast.plans.fleet import SHIFT_GAP_SECONDS, build_ride_intervals
from curbcast.sources.scratch import materialize_lookup

# Sort order of a cab's rides. Rides that match on all of these columns are deduplicated.
_SORT_COLUMNS = ("begins", "ends", "id", "comm_pick", "comm_drop")
_PICKUP_COLUMNS = ("begins", "comm_pick")


def _link_rides_within_slots(rides: DataFrame) -> DataFrame:
    """Deduplicate rides and add the `first_*` ride, `next_*` ride and running maximum end time within each slot."""
    slot = floor(col("begins") / SHIFT_GAP_SECONDS).alias("slot")
    slot_window = Window.partitionBy("taxi", "slot").orderBy(*_SORT_COLUMNS)
    running_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        build_ride_intervals(rides, "id", "comm_pick", "comm_drop")
        .select(unhex(sha2("taxi", 256)).alias("taxi"), slot, *_SORT_COLUMNS)
        .select(
            "*",
            *[
                lead(column).over(slot_window).alias(f"next_{column}")
                for column in _SORT_COLUMNS
            ],
            *[
                first(column).over(running_window).alias(f"first_{column}")
                for column in _PICKUP_COLUMNS
            ],
            F.max("ends").over(running_window).alias("busy_until"),
        )
        .filter(
            " OR ".join(
                f"{column} IS DISTINCT FROM next_{column}" for column in _SORT_COLUMNS
            )
        )
    )


def find_next_fares(rides: DataFrame) -> DataFrame:
    """Return each distinct ride's `ends`, `comm_drop` and `next` pickup in the same shift (null if none)."""
    linked_rides = _link_rides_within_slots(rides)
    cab_window = Window.partitionBy("taxi").orderBy("first_begins")
    running_window = cab_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    next_pickup_columns = {
        f"next_{column}": lead(f"first_{column}").over(cab_window)
        for column in _PICKUP_COLUMNS
    }
    slot_summaries = repartition_across_cores(
        linked_rides.filter("next_begins IS NULL"), "taxi"
    ).withColumns(
        {**next_pickup_columns, "busy_until": F.max("busy_until").over(running_window)}
    )
    pickup_expr = "struct(next_begins AS begins, next_comm_pick AS comm_pick)"
    next_fare_expr = f"if(next_begins <= busy_until + {SHIFT_GAP_SECONDS}, {pickup_expr}, NULL) AS next"
    return (
        linked_rides.filter("next_begins IS NOT NULL")
        .unionByName(slot_summaries)
        .selectExpr("ends", "comm_drop", next_fare_expr)
    )


def compute_wait_times(rides: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute next-fare counts, same-area counts and waits in minutes per drop-off area, weekday, hour and rain bin.

    Waits are whole seconds within a shift, so the median is computed from value counts rather than individual rides.
    """
    hourly_rain = reports.groupBy("timernd").agg(F.max("prnd").alias("prnd"))
    keys = ["comm_drop", "day", "hour", "prnd"]
    wait_minutes = expr(
        "if(next IS NULL, NULL, greatest(next.begins - ends, 0) / 60) AS wait"
    )
    return (
        find_next_fares(rides)
        .withColumn("timernd", floor_hour(from_epoch_seconds("ends")))
        .join(materialize_lookup(hourly_rain, "hourly-rain"), "timernd", "left")
        .withColumns({"day": iso_weekday("timernd"), "hour": hour("timernd")})
        .groupBy(*keys, wait_minutes)
        .agg(
            count("*").alias("rides"),
            expr("count_if(next.comm_pick = comm_drop) AS same_area"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("rides").alias("dropoffs"),
            expr("sum(if(wait IS NULL, 0, rides)) AS next_fares"),
            F.sum("same_area").alias("same_area"),
            weighted_mean("wait", "rides").alias("mean_wait"),
            expr("percentile(wait, 0.5, rides) AS median_wait"),
        )
    )
