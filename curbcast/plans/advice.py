"""Area and shift recommendations based on the area forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, last, row_number

from curbcast.model import MEASURES
from curbcast.operators.markov import compute_expected_rewards
from curbcast.plans.forecast import (
    POINT_GROUP_KEYS,
    group_equivalent_points,
    match_areas,
)
from curbcast.sources.scratch import materialize_lookup

# Compare incomes at this many decimal places so floating-point error doesn't affect rankings.
_DECIMALS = 4


def rank_best_areas(
    points: DataFrame, area_history: DataFrame, top_n: int = 5
) -> DataFrame:
    """Join each point to the `top_n` areas by predicted income per cab, with their rank in `place`.

    Ties go to the area with more historical data, then to the lower id. Areas are ranked once per group of
    equivalent points, which avoids building the full forecast for the archive.
    """
    rank_window = Window.partitionBy(*POINT_GROUP_KEYS).orderBy(
        F.round("d_hr_cab", _DECIMALS).desc(), desc("avged_over"), "comm_pick"
    )
    top_areas = (
        match_areas(group_equivalent_points(points), area_history)
        .filter("d_hr_cab IS NOT NULL")
        .select(
            *POINT_GROUP_KEYS,
            row_number().over(rank_window).alias("place"),
            "comm_pick",
            *MEASURES,
        )
        .filter(col("place") <= top_n)
    )
    return points.join(
        materialize_lookup(top_areas, "best-areas"), list(POINT_GROUP_KEYS)
    )


def find_best_shift_windows(area_forecast: DataFrame, hours: int = 8) -> DataFrame:
    """Find each area's highest-income run of `hours` fully predicted steps in one forecast; the earliest on a tie."""
    shift_window = (
        Window.partitionBy("comm_pick")
        .orderBy("step")
        .rowsBetween(Window.currentRow, hours - 1)
    )
    shifts = area_forecast.select(
        "comm_pick",
        col("step").alias("first_step"),
        col("time").alias("first_time"),
        last("time").over(shift_window).alias("last_time"),
        F.sum("d_hr_cab").over(shift_window).alias("income"),
        count("d_hr_cab").over(shift_window).alias("predicted"),
    )
    rank_window = Window.partitionBy("comm_pick").orderBy(
        F.round("income", _DECIMALS).desc(), "first_step"
    )
    return (
        shifts.filter(col("predicted") == hours)
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .drop("predicted", "place")
    )


def expected_shift_income(
    area_forecast: DataFrame, transition_counts: DataFrame, hours: int = 8
) -> DataFrame:
    """Compute expected shift income from each area and step of one forecast, accounting for trips between areas."""
    rewards = area_forecast.selectExpr(
        "step", "comm_pick AS state", "coalesce(d_hr_cab, 0) AS reward"
    )
    shifts = compute_expected_rewards(rewards, transition_counts, hours).toDF(
        "step", "comm_pick", "hours", "income"
    )
    return area_forecast.select("step", "comm_pick", "time").join(
        shifts, ["step", "comm_pick"]
    )
