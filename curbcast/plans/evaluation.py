"""Forecast evaluation: coverage, match quality, stability and backtests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    size,
    struct,
    try_divide,
)

from curbcast.functions.aggregates import sum_columns, weighted_mean
from curbcast.functions.bins import HISTORY_BINS
from curbcast.functions.clock import timestamp_ntz_literal
from curbcast.model import AREA, BUCKET, CITY, HOLDOUT_START
from curbcast.operators.combine import repeat_rows
from curbcast.operators.sequences import summarize_sequences
from curbcast.plans.advice import rank_best_areas
from curbcast.plans.forecast import (
    group_equivalent_points,
    compute_area_coverage,
    find_candidate_buckets,
    get_distinct_limits,
    match_archive,
    match_areas,
    match_city,
    with_area_ids,
)
from curbcast.plans.history import AREA_BUCKET, compute_bucket_means
from curbcast.plans.hourly import with_weather
from curbcast.plans.points import LIMIT_COLUMNS, rebin
from curbcast.plans.weather import count_reports
from curbcast.sources.scratch import materialize_lookup, materialize


def history_coverage(
    points: DataFrame, city_history: DataFrame, area_history: DataFrame
) -> DataFrame:
    """Return each response's limits, the history bucket counts within them, and the number of areas with no data."""
    responses = materialize(
        points.filter("step = 0").select("payload_id", *LIMIT_COLUMNS), "limits"
    )
    limits = get_distinct_limits(responses)
    city = (
        find_candidate_buckets(limits, city_history)
        .groupBy(*LIMIT_COLUMNS)
        .agg(count("*").alias("city_buckets"))
    )
    areas = compute_area_coverage(limits, with_area_ids(area_history)).withColumn(
        "empty_areas", size("blank")
    )
    return (
        responses.join(city, list(LIMIT_COLUMNS), "left")
        .join(areas, list(LIMIT_COLUMNS), "left")
        .fillna(0, subset=["city_buckets", "area_buckets"])
        .select(
            "payload_id",
            *LIMIT_COLUMNS,
            "city_buckets",
            "area_buckets",
            "area_min",
            "area_max",
            "empty_areas",
        )
    )


def consistent_bin_forecast(points: DataFrame, city_history: DataFrame) -> DataFrame:
    """Recompute the city forecast using the history's bins, and flag whether the matched bucket `changed`."""
    matched_bucket = struct(*[f"matched_{key}" for key in BUCKET])
    baseline = match_city(points, city_history).select(
        *points.columns, matched_bucket.alias("usual_bucket")
    )
    rebinned = match_city(
        rebin(materialize(baseline, "matches"), HISTORY_BINS), city_history
    )
    changed = (~matched_bucket.eqNullSafe(col("usual_bucket"))).alias("changed")
    return rebinned.select(
        "payload_id",
        "step",
        "time",
        "trnd",
        "prnd",
        "crit",
        "matched_crit",
        "rides",
        "d_hr_cab",
        changed,
    )


def match_quality(points: DataFrame, area_history: DataFrame) -> DataFrame:
    """Count points per area and type of bucket mismatch, and how many are based on a single historical hour."""
    match_type = """CASE WHEN matched_crit IS NULL THEN 'none'
                   WHEN (prnd = 0) != (matched_prnd = 0) THEN 'wetness'
                   WHEN hour != matched_hour THEN 'hour'
                   WHEN day != matched_day THEN 'day'
                   WHEN trnd != matched_trnd THEN 'temperature'
                   WHEN prnd != matched_prnd THEN 'rain' ELSE 'exact' END AS kind"""
    return (
        match_areas(group_equivalent_points(points), area_history)
        .groupBy("comm_pick", expr(match_type))
        .agg(
            F.sum("points").alias("points"),
            expr("sum(if(avged_over = 1, points, 0)) AS thin_points"),
        )
        .withColumn(
            "share",
            col("points") / F.sum("points").over(Window.partitionBy("comm_pick")),
        )
    )


def forecast_revisions(points: DataFrame, city_history: DataFrame) -> DataFrame:
    """Summarize revisions to the citywide ride forecast for each target hour, ordering responses by issue time."""
    versions = (
        match_city(points, city_history)
        .filter("rides IS NOT NULL")
        .groupBy("target_hour", "issued_at", "payload_id")
        .agg(
            min_by("crit", "step").alias("crit"), min_by("rides", "step").alias("rides")
        )
    )
    summary = summarize_sequences(
        versions, ["target_hour"], ["issued_at", "payload_id"], "crit", "rides"
    )
    return summary.toDF(
        "target_hour",
        "versions",
        "bucket_changes",
        "first_rides",
        "last_rides",
        "min_rides",
        "max_rides",
    )


def _error_aggregates() -> list[Column]:
    return [
        expr("count(*) AS pairs"),
        expr("avg(rides) AS predicted_rides"),
        expr("avg(actual_rides) AS actual_rides"),
        expr("avg(abs(rides - actual_rides)) AS rides_mae"),
        expr("avg(abs(d_hr_cab - actual_income)) AS d_hr_cab_mae"),
    ]


def city_backtest(
    points: DataFrame,
    city_hours: DataFrame,
    reports: DataFrame,
    cutoff: datetime = HOLDOUT_START,
) -> DataFrame:
    """Compute city forecast error per lead time from `cutoff` onward, using only the history before it."""
    city_hours = materialize(city_hours, "city-hours")
    history = compute_bucket_means(
        with_weather(
            city_hours.filter(col("startrnd") < timestamp_ntz_literal(cutoff)), reports
        ),
        CITY,
    )
    actuals = city_hours.selectExpr(
        "startrnd AS target_hour", "rides AS actual_rides", "d_hr_cab AS actual_income"
    )
    return (
        match_city(
            materialize(
                points.filter(col("time") >= timestamp_ntz_literal(cutoff)), "points"
            ),
            history,
        )
        .filter("rides IS NOT NULL")
        .join(actuals, "target_hour")
        .groupBy("lead_hours")
        .agg(*_error_aggregates())
    )


def _split_at_cutoff(
    points: DataFrame, area_hours: DataFrame, reports: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the holdout points from `cutoff` onward, the earlier area history, and holdout actuals per area hour.

    `usual_income` is that hour's revenue per cab hour across all numbered areas.
    """
    area_hours = materialize(area_hours, "area-hours")
    is_past = col("startrnd") < timestamp_ntz_literal(cutoff)
    history = compute_bucket_means(
        with_weather(area_hours.filter(is_past), reports), AREA
    )

    hour_window = Window.partitionBy("target_hour")
    actuals = (
        with_area_ids(area_hours.filter(~is_past))
        .groupBy(col("startrnd").alias("target_hour"), "comm_pick")
        .agg(*sum_columns(["rides", "sum_fares", "taxis"]))
        .select(
            "target_hour",
            "comm_pick",
            col("rides").alias("actual_rides"),
            try_divide("sum_fares", "taxis").alias("actual_income"),
            try_divide(
                F.sum("sum_fares").over(hour_window), F.sum("taxis").over(hour_window)
            ).alias("usual_income"),
        )
    )
    holdout = points.filter(col("time") >= timestamp_ntz_literal(cutoff))
    return (
        materialize(holdout, "points"),
        materialize(history, "history"),
        materialize_lookup(actuals, "actual-hours"),
    )


def area_backtest(
    points: DataFrame,
    area_hours: DataFrame,
    reports: DataFrame,
    cutoff: datetime = HOLDOUT_START,
) -> DataFrame:
    """Compute forecast error per area from `cutoff` onward, over the hours in which the area had a ride."""
    points, history, actuals = _split_at_cutoff(points, area_hours, reports, cutoff)
    forecasts = match_archive(points, history).filter("rides IS NOT NULL")
    return (
        forecasts.join(actuals, ["target_hour", "comm_pick"])
        .groupBy("comm_pick")
        .agg(*_error_aggregates())
    )


def advice_backtest(
    points: DataFrame,
    area_hours: DataFrame,
    reports: DataFrame,
    cutoff: datetime = HOLDOUT_START,
) -> DataFrame:
    """Compare predicted, actual and all-area baseline income for each recommendation rank.

    Incomes are averaged over the `pairs`: recommendations whose area has an actual income for that hour.
    """
    points, history, actuals = _split_at_cutoff(points, area_hours, reports, cutoff)
    return (
        rank_best_areas(points, history)
        .join(actuals, ["target_hour", "comm_pick"], "left")
        .groupBy("place")
        .agg(
            count("*").alias("recommendations"),
            count("actual_income").alias("pairs"),
            expr(
                "avg(d_hr_cab) FILTER (WHERE actual_income IS NOT NULL) AS predicted_income"
            ),
            avg("actual_income").alias("actual_income"),
            expr(
                "avg(usual_income) FILTER (WHERE actual_income IS NOT NULL) AS usual_income"
            ),
        )
    )


def bucket_backtest(facts: DataFrame, cutoff: datetime = HOLDOUT_START) -> DataFrame:
    """Compare the ride count MAE of bucket means and a weekday-and-hour baseline, per area.

    Both are computed from the hours before `cutoff` and evaluated from `cutoff` onward.
    """

    def training_mean(*keys: str):
        return weighted_mean(
            "if(is_past, rides, NULL)", "reports", Window.partitionBy(*keys)
        )

    return (
        facts.dropna(subset=["comm_pick", "trnd"])
        .withColumn("is_past", col("startrnd") < timestamp_ntz_literal(cutoff))
        .withColumn("by_calendar", training_mean("comm_pick", "day", "hour"))
        .withColumn("by_weather", training_mean(*AREA_BUCKET))
        .filter("NOT is_past")
        .withColumn("covered", expr("if(by_weather IS NULL, 0, reports)"))
        .groupBy("comm_pick")
        .agg(
            F.sum("reports").alias("test_rows"),
            F.sum("covered").alias("covered_rows"),
            weighted_mean("abs(by_weather - rides)", "covered").alias("weather_mae"),
            weighted_mean("abs(by_calendar - rides)", "covered").alias("calendar_mae"),
        )
    )


def walk_forward(facts: DataFrame) -> DataFrame:
    """Return each area hour with the expanding means over strictly earlier hours in its bucket."""
    prior_window = (
        Window.partitionBy(*AREA_BUCKET)
        .orderBy("startrnd")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_means = facts.select(
        "startrnd",
        "comm_pick",
        "trnd",
        "prnd",
        "rides",
        "d_hr_cab",
        coalesce(F.sum("reports").over(prior_window), lit(0)).alias("prior_count"),
        weighted_mean("rides", "reports", prior_window).alias("prior_rides"),
        weighted_mean("d_hr_cab", "reports", prior_window).alias("prior_d_hr_cab"),
        "reports",
    )
    return repeat_rows(prior_means, "reports")


def with_observations(points: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each point to its hour's `observed_*` weather. `reports` counts the point-report pairs a row represents."""
    readings = ["tdry", "trnd", "precip"]
    observed = count_reports(reports.filter("tdry IS NOT NULL"), readings).selectExpr(
        "timernd AS target_hour",
        "reports",
        *[f"{reading} AS observed_{reading}" for reading in readings],
    )
    return points.join(observed, "target_hour")


def weather_skill(points: DataFrame, reports: DataFrame) -> DataFrame:
    """Score weather forecasts per lead time: temperature MAE, bin matches, and rain hits, misses and false alarms."""
    conditions = {
        "same_trnd": "trnd = observed_trnd",
        "hits": "precip > 0 AND observed_precip > 0",
        "misses": "precip <= 0 AND observed_precip > 0",
        "false_alarms": "precip > 0 AND observed_precip <= 0",
    }
    return (
        with_observations(points, reports)
        .groupBy("lead_hours")
        .agg(
            F.sum("reports").alias("pairs"),
            weighted_mean("abs(tdry - observed_tdry)", "reports").alias("temp_mae"),
            *[
                expr(f"sum(if({cond}, reports, 0)) AS {name}")
                for name, cond in conditions.items()
            ],
        )
    )
