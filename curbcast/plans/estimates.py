"""Approximate aggregates from mergeable sketches, which avoid shuffling cab ids and individual values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    to_date,
    unix_date,
)

from curbcast.model import Grain
from curbcast.plans.hourly import metrics_from_totals, ride_total_aggregates

# 2^13 registers give a standard error of about 1.1%, in at most 4 KB. Small sets are counted exactly.
_SKETCH_BITS = 13

# Quantile sketches have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 500


def _cab_sketch() -> Column:
    """Build a HyperLogLog sketch of cab ids, hashing them first because the sketch skips empty strings."""
    return expr(
        f"hll_sketch_agg(if(taxi IS NULL, NULL, xxhash64(taxi)), {_SKETCH_BITS})"
    )


def estimate_hourly_metrics(rides: DataFrame, grain: Grain) -> DataFrame:
    """Approximate `hourly.compute_hourly_metrics` in a single shuffle by estimating the distinct cab count."""
    taxis = hll_sketch_estimate(_cab_sketch()).alias("taxis")
    return metrics_from_totals(
        rides.groupBy("startrnd", *grain.keys).agg(taxis, *ride_total_aggregates()),
        grain,
    )


def trailing_active_cabs(rides: DataFrame, days: int = 30) -> DataFrame:
    """Count rides and estimate distinct cabs over the trailing `days`, for each area and date with a ride.

    Builds one sketch per area and day, then merges the sketches over a rolling window.
    """
    daily = (
        rides.filter("startrnd IS NOT NULL")
        .groupBy("comm_pick", to_date("startrnd").alias("ride_date"))
        .agg(count("*").alias("rides"), _cab_sketch().alias("cabs"))
    )
    trailing_window = (
        Window.partitionBy("comm_pick")
        .orderBy(unix_date("ride_date"))
        .rangeBetween(1 - days, 0)
    )
    return daily.select(
        "comm_pick",
        "ride_date",
        F.sum("rides").over(trailing_window).alias(f"rides_{days}d"),
        hll_sketch_estimate(hll_union_agg("cabs").over(trailing_window)).alias(
            f"cabs_{days}d"
        ),
    )


def ride_pay_quantiles(rides: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of per-ride revenue and rates, by area and hour of day."""
    metrics = ["total", "permile", "permin"]
    percentiles = [
        expr(f"percentile_approx({m}, array(0.05, 0.5, 0.95), {_RANK_ACCURACY}) AS {m}")
        for m in metrics
    ]
    return (
        rides.filter("startrnd IS NOT NULL")
        .groupBy("comm_pick", hour("startrnd").alias("hour"))
        .agg(count("*").alias("n"), *percentiles)
        .unpivot(["comm_pick", "hour", "n"], metrics, "metric", "q")
        .selectExpr(
            "comm_pick",
            "hour",
            "metric",
            "n",
            "q[0] AS q05",
            "q[1] AS q50",
            "q[2] AS q95",
        )
    )
