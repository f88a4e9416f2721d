"""Fleet analytics: shifts, income per cab, trends per area, and transitions between areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, least

from curbcast.functions.aggregates import sum_columns
from curbcast.functions.clock import (
    MAX_EPOCH_SECONDS,
    SECONDS_PER_HOUR,
    epoch_seconds,
    from_epoch_seconds,
    month_start,
)
from curbcast.functions.parsing import parse_area_id
from curbcast.model import DEFAULT_RULES, Rules
from curbcast.operators.markov import compute_steady_state
from curbcast.operators.quantiles import exact_quantiles
from curbcast.operators.sessions import merge_intervals
from curbcast.plans.trips import filter_outliers
from curbcast.sources.scratch import materialize

# An inactivity gap longer than this many seconds ends a shift.
SHIFT_GAP_SECONDS = 2 * SECONDS_PER_HOUR


def build_ride_intervals(rides: DataFrame, *extra_columns: str) -> DataFrame:
    """Compute `begins` and `ends` in epoch seconds for each ride with a cab and a start time.

    The end is derived from the duration; the reported end time is ignored.
    """
    begins = epoch_seconds("start_time")
    return rides.filter("taxi IS NOT NULL AND start_time IS NOT NULL").select(
        "taxi",
        begins.alias("begins"),
        (
            begins + least(expr("greatest(floor(dur), 0)"), MAX_EPOCH_SECONDS - begins)
        ).alias("ends"),
        expr("1L AS rides"),
        col("total").alias("revenue"),
        *extra_columns,
    )


def merge_into_shifts(intervals: DataFrame) -> DataFrame:
    """Sessionize each cab's rides or existing shifts, splitting on gaps longer than `SHIFT_GAP_SECONDS`."""
    return merge_intervals(intervals, ["taxi"], SHIFT_GAP_SECONDS, ["rides", "revenue"])


def summarize_shifts(shifts: DataFrame) -> DataFrame:
    """Return merged shifts with start and end timestamps and revenue per hour worked, including idle time."""
    return shifts.select(
        "taxi",
        from_epoch_seconds("begins").alias("shift_start"),
        from_epoch_seconds("ends").alias("shift_end"),
        "rides",
        "revenue",
        expr(f"try_divide(revenue, (ends - begins) / {SECONDS_PER_HOUR}) AS d_hour"),
    )


def to_shift_intervals(shift_summaries: DataFrame) -> DataFrame:
    """Convert the output of `summarize_shifts` back to intervals so that stored shifts can be merged again."""
    begins = epoch_seconds("shift_start").alias("begins")
    ends = epoch_seconds("shift_end").alias("ends")
    return shift_summaries.select("taxi", begins, ends, "rides", "revenue")


def compute_income_distribution(rides: DataFrame) -> DataFrame:
    """Compute the monthly distribution of revenue per active hour across cabs."""
    cab_months = materialize(
        rides.filter("taxi IS NOT NULL AND startrnd IS NOT NULL")
        .groupBy(month_start("startrnd").alias("month"), "taxi")
        .agg(count_distinct("startrnd").alias("hours"), F.sum("total").alias("revenue"))
        .selectExpr("month", "hours", "revenue / hours AS rate"),
        "cab-months",
    )
    totals = cab_months.groupBy("month").agg(
        count("*").alias("cabs"),
        F.sum("hours").alias("cab_hours"),
        avg("rate").alias("mean_rate"),
    )
    quantiles = exact_quantiles(
        cab_months, ["month"], "rate", {"q05": 0.05, "q50": 0.5, "q95": 0.95}
    )
    return totals.join(quantiles.drop("n"), "month")


def compute_year_over_year(area_hours: DataFrame) -> DataFrame:
    """Compare each area's monthly rides and income with the same month of the previous year."""
    area_months = (
        area_hours.filter("startrnd IS NOT NULL")
        .groupBy("comm_pick", month_start("startrnd").alias("month"))
        .agg(
            F.sum("rides").alias("rides"),
            F.sum("sum_fares").alias("revenue"),
            expr("try_divide(sum(sum_fares), sum(taxis)) AS d_hr_cab"),
        )
    )
    month_number = expr("year(month) * 12 + month(month)")
    prior_year = (
        Window.partitionBy("comm_pick").orderBy(month_number).rangeBetween(-12, -12)
    )
    return area_months.withColumns(
        {
            "prior_rides": F.max("rides").over(prior_year),
            "prior_d_hr_cab": F.max("d_hr_cab").over(prior_year),
        }
    ).withColumn("rides_ratio", expr("rides / prior_rides"))


def count_area_transitions(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the `count` of rides from each `source` area id to each `target` area id, materialized for reuse."""
    raw_counts = filter_outliers(trips, rules).groupBy("comm_pick", "comm_drop").count()
    area_ids = [
        parse_area_id("comm_pick").alias("source"),
        parse_area_id("comm_drop").alias("target"),
    ]
    return materialize(
        raw_counts.groupBy(*area_ids).agg(*sum_columns(["count"])), "moves"
    ).dropna()


def compute_steady_state_locations(
    transitions: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute each area's pickups, drop-offs and steady-state share of cabs, modelling rides as a Markov chain."""
    traffic = (
        transitions.selectExpr(
            "stack(2, source, count, 0L, target, 0L, count) AS (area, pickups, dropoffs)"
        )
        .groupBy("area")
        .agg(*sum_columns(["pickups", "dropoffs"]))
    )
    return traffic.join(
        compute_steady_state(transitions, damping).withColumnRenamed("state", "area"),
        "area",
    )
