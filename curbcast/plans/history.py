"""Historical averages and related statistics per bucket of similar hours.

Most functions take `facts`: hourly metrics joined to weather by `hourly.with_weather`. A bucket covers
one weekday and hour, so it grows by at most one hour per week regardless of trip volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from curbcast.functions.aggregates import weighted_mean
from curbcast.functions.clock import explode_hours, explode_weekdays
from curbcast.model import AREA, BUCKET, HOURLY_SOURCE, MEASURES, Grain
from curbcast.operators.combine import join_null_safe, repeat_rows
from curbcast.plans.hourly import compute_hourly_metrics_by_grain, with_weather
from curbcast.sources.scratch import materialize

AREA_BUCKET = (*BUCKET, *AREA.keys)


def compute_bucket_means(facts: DataFrame, grain: Grain) -> DataFrame:
    """Build a history table with the mean of each hourly metric and the hour count (`avged_over`) per bucket.

    Hours with rides are not weighted by ride volume. A null temperature or area forms its own group.
    """
    means = [
        weighted_mean(metric, "reports").alias(measure)
        for measure, metric in HOURLY_SOURCE.items()
    ]
    return facts.groupBy(*BUCKET, *grain.keys).agg(
        *means, F.sum("reports").alias("avged_over")
    )


def build_histories(
    rides: DataFrame, reports: DataFrame, grains: Sequence[Grain]
) -> dict[Grain, DataFrame]:
    """Build the history table for each grain. When computed in one action, they share one scan of the rides."""
    hourly = compute_hourly_metrics_by_grain(rides, grains)
    return {
        grain: compute_bucket_means(with_weather(hourly[grain], reports), grain)
        for grain in grains
    }


def diff_histories(old: DataFrame, new: DataFrame) -> DataFrame:
    """Label each bucket of two area histories as `inserted`, `deleted` or `matched`, with the new measures."""
    old_counts = old.selectExpr(*AREA_BUCKET, "avged_over AS old_avged_over")
    action = """CASE WHEN old_avged_over IS NULL THEN 'inserted'
                     WHEN avged_over IS NULL THEN 'deleted' ELSE 'matched' END AS action"""
    joined = join_null_safe(new, old_counts, AREA_BUCKET, "full")
    return joined.selectExpr(*AREA_BUCKET, action, *MEASURES, "old_avged_over")


def build_pooled_history(facts: DataFrame) -> DataFrame:
    """Build the area history weighted by ride and cab counts, so low-volume hours contribute less."""
    return facts.groupBy(*AREA_BUCKET).agg(
        expr("sum(rides * reports) AS total_rides"),
        expr("sum(taxis * reports) AS cab_hours"),
        expr("try_divide(sum(sum_fares * reports), sum(taxis * reports)) AS d_hr_cab"),
        weighted_mean("avg_permile", "rides * reports").alias("d_mile"),
        weighted_mean("avg_permin", "rides * reports").alias("d_min"),
        expr("sum(sum_fares * reports) / sum(rides * reports) AS d_ride"),
    )


def compute_income_quantiles(facts: DataFrame) -> DataFrame:
    """Compute the 5%, 50% and 95% quantiles of hourly income per cab in each area bucket."""
    return (
        facts.groupBy(*AREA_BUCKET)
        .agg(
            expr("sum(if(d_hr_cab IS NULL, 0, reports)) AS n"),
            expr("percentile(d_hr_cab, array(0.05, 0.5, 0.95), reports) AS q"),
        )
        .selectExpr(*AREA_BUCKET, "n", "q[0] AS q05", "q[1] AS q50", "q[2] AS q95")
    )


def compute_zero_filled_demand(rides: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute mean rides per area and bucket, counting an area's hours without rides as zero.

    An hour with no rides in any area is missing data, not zero demand. Rows for empty hours are never generated:
    an area's ride count in a bucket is divided by the bucket's citywide hour count.
    """
    counts = materialize(
        rides.groupBy("startrnd", "comm_pick").agg(count("*").alias("rides")),
        "ride-counts",
    )
    city_hours = (
        with_weather(counts.select("startrnd").distinct(), reports)
        .groupBy(*BUCKET)
        .agg(F.sum("reports").alias("hours"))
    )
    area_counts = counts.filter("comm_pick IS NOT NULL")
    active_buckets = (
        with_weather(area_counts, reports)
        .groupBy(*AREA_BUCKET)
        .agg(
            expr("sum(reports) AS active_hours"), expr("sum(rides * reports) AS rides")
        )
    )
    week_grid = (
        area_counts.select("comm_pick")
        .distinct()
        .withColumn("day", explode_weekdays())
        .withColumn("hour", explode_hours())
    )
    return join_null_safe(
        week_grid.join(city_hours, ["day", "hour"]), active_buckets, AREA_BUCKET, "left"
    ).selectExpr(
        *AREA_BUCKET,
        "hours",
        "coalesce(active_hours, 0) AS active_hours",
        "coalesce(rides, 0) / hours AS rides",
    )


def compute_rain_uplift(area_history: DataFrame) -> DataFrame:
    """Compute rides and income in light and heavy rain relative to dry hours with the same time and temperature."""
    baseline_window = Window.partitionBy("comm_pick", "trnd", "day", "hour")
    return (
        area_history.dropna(subset=["comm_pick", "trnd", "d_hr_cab"])
        .withColumns(
            {
                "dry_rides": expr("max(if(prnd = 0, rides, NULL))").over(
                    baseline_window
                ),
                "dry_income": expr("max(if(prnd = 0, d_hr_cab, NULL))").over(
                    baseline_window
                ),
            }
        )
        .filter("prnd > 0 AND dry_rides IS NOT NULL")
        .groupBy("comm_pick", "prnd")
        .agg(
            expr("count(*) AS buckets"),
            expr("sum(avged_over) AS wet_hours"),
            expr(
                "sum(rides * avged_over) / sum(dry_rides * avged_over) AS rides_ratio"
            ),
            expr(
                "try_divide(sum(d_hr_cab * avged_over), sum(dry_income * avged_over)) AS income_ratio"
            ),
        )
    )


def detect_demand_anomalies(facts: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Return area hours with rides at least `threshold` Poisson standard deviations from the rest of their bucket."""
    bucket_window = Window.partitionBy(*AREA_BUCKET)
    anomalies = (
        facts.withColumns(
            {
                "peers": F.sum("reports").over(bucket_window) - 1,
                "peer_rides": expr("sum(rides * reports)").over(bucket_window)
                - col("rides"),
            }
        )
        .withColumn("expected_rides", try_divide("peer_rides", "peers"))
        .withColumn("score", expr("(rides - expected_rides) / sqrt(expected_rides)"))
        .filter(F.abs("score") >= threshold)
    )
    columns = [
        "startrnd",
        "comm_pick",
        "trnd",
        "prnd",
        "rides",
        "peers",
        "expected_rides",
        "score",
    ]
    return repeat_rows(anomalies, "reports").select(*columns)
