"""Lightweight models of demand, income, forecast bias and weekly demand patterns by area."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, count

from curbcast.functions.aggregates import weighted_mean
from curbcast.functions.clock import (
    HOURS_PER_WEEK,
    explode_hours,
    timestamp_ntz_literal,
)
from curbcast.model import BUCKET, HOLDOUT_START
from curbcast.operators.combine import repeat_rows
from curbcast.operators.factors import fit_factors
from curbcast.operators.kmeans import k_means
from curbcast.operators.regression import fit_linear, predict_linear
from curbcast.plans.evaluation import with_observations
from curbcast.plans.hourly import with_weather
from curbcast.sources.scratch import materialize

_DEMAND_TERMS = (
    ["comm_pick"],
    ["day", "hour"],
    ["trnd", "prnd"],
    ["comm_pick", "hour"],
)

_INCOME_FEATURES = (
    "tdry / 10D",
    "if(precip > 0, 1, 0)",
    "if(day >= 6, 1, 0)",
    "sin(2 * pi() * hour / 24)",
    "cos(2 * pi() * hour / 24)",
)

# Forecast temperatures outside this Fahrenheit range are in the wrong unit.
_PLAUSIBLE_TEMPERATURES = (-100, 200)


def predict_demand(
    area_hours: DataFrame, reports: DataFrame, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Return actual, baseline (the area's training mean) and predicted rides per area hour from `cutoff` onwards.

    Only hours with at least one ride are recorded, so the target is `rides - 1`, modelled as a product of
    factors for area, hour of week, weather and the area-by-hour interaction. Duplicate reports add no
    information, so each area hour has a total training weight of 1, split across its reports.
    """
    facts = with_weather(area_hours, reports, [*BUCKET, "tdry", "precip"]).dropna(
        subset=["comm_pick", "tdry"]
    )
    output_columns = ["startrnd", "comm_pick", "tdry", "precip", "rides"]
    facts = materialize(
        facts.selectExpr(*output_columns, *BUCKET, "reports", "rides - 1 AS further"),
        "area-facts",
    )
    is_train = col("startrnd") < timestamp_ntz_literal(cutoff)

    train = facts.filter(is_train)
    sample_weight = col("reports") / F.sum("reports").over(
        Window.partitionBy("startrnd", "comm_pick")
    )
    model = fit_factors(
        materialize(train.withColumn("share", sample_weight), "past-hours"),
        ["further"],
        _DEMAND_TERMS,
        "share",
    )

    mean_rides = weighted_mean("rides", "reports").alias("mean")
    area_means = train.groupBy("comm_pick").agg(mean_rides)
    predictions = model.predict(facts.filter(~is_train)).join(
        area_means, "comm_pick", "left"
    )
    return repeat_rows(predictions, "reports").select(
        *output_columns,
        coalesce("mean", train.agg(mean_rides).scalar()).alias("baseline"),
        (col("fitted_further") + 1).alias("predicted"),
    )


def predict_income(
    points: DataFrame, area_hours: DataFrame, reports: DataFrame
) -> DataFrame:
    """Predict dollars per cab hour at each point of one forecast, using one ridge regression per area."""
    facts = with_weather(area_hours, reports, ["tdry", "precip", "day", "hour"])
    train = facts.dropna(subset=["comm_pick", "tdry", "d_hr_cab"])
    models = fit_linear(
        train,
        ["comm_pick"],
        _INCOME_FEATURES,
        "d_hr_cab",
        weight="reports",
        penalty=1.0,
    )
    return (
        models.withColumn("hour", explode_hours())
        .join(points, "hour")
        .withColumn("d_hr_cab", predict_linear(_INCOME_FEATURES))
        .selectExpr("comm_pick", "step", "time", "n AS train_rows", "d_hr_cab")
    )


def fit_temperature_corrections(points: DataFrame, reports: DataFrame) -> DataFrame:
    """Regress observed on forecast temperature per lead time, and report the RMSE before and after correction.

    Requires at least three distinct forecast temperatures. The least-squares fit uses mean-centred forecasts and
    forecast errors, so the sums stay numerically stable even if nearly all forecasts are identical.
    """
    pairs = with_observations(
        points.filter(col("tdry").between(*_PLAUSIBLE_TEMPERATURES)), reports
    )
    errors_by_temperature = materialize(
        pairs.groupBy("lead_hours", "tdry").agg(
            F.sum("reports").alias("pairs"),
            weighted_mean("observed_tdry - tdry", "reports").alias("error"),
            weighted_mean("pow(observed_tdry - tdry, 2)", "reports").alias(
                "squared_error"
            ),
        ),
        "temperature-errors",
    )
    lead_time_means = errors_by_temperature.groupBy("lead_hours").agg(
        weighted_mean("tdry", "pairs").alias("centre"),
        weighted_mean("error", "pairs").alias("mean_error"),
    )
    moment_exprs = {
        "bias": "error",
        "mse": "squared_error",
        "variance": "pow(tdry - centre, 2)",
        "covariance": "(tdry - centre) * (error - mean_error)",
    }
    return (
        errors_by_temperature.join(lead_time_means, "lead_hours")
        .groupBy("lead_hours")
        .agg(
            F.sum("pairs").alias("pairs"),
            count("*").alias("temperatures"),
            F.max("centre").alias("centre"),
            *[
                weighted_mean(expr, "pairs").alias(name)
                for name, expr in moment_exprs.items()
            ],
        )
        .withColumn(
            "tilt",
            F.expr("if(temperatures >= 3, try_divide(covariance, variance), NULL)"),
        )
        .withColumn("unexplained", F.expr("mse - bias * bias - tilt * covariance"))
        .selectExpr(
            "lead_hours",
            "pairs",
            "bias - tilt * centre AS intercept",
            "1 + tilt AS slope",
            "sqrt(mse) AS rmse_before",
            "sqrt(if(unexplained < 0, 0, unexplained)) AS rmse_after",
        )
    )


def cluster_areas(rides: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster the areas by their distribution of rides over the hours of the week.

    Clusters are numbered in order of their minimum area id.
    """
    shares_expr = f"transform(sequence(0, {HOURS_PER_WEEK - 1}), slot -> coalesce(counts[slot], 0) / rides)"
    profiles = materialize(
        rides.filter("startrnd IS NOT NULL AND comm_pick IS NOT NULL")
        .groupBy("comm_pick", F.expr("weekday(startrnd) * 24 + hour(startrnd) AS slot"))
        .count()
        .groupBy("comm_pick")
        .agg(
            F.sum("count").alias("rides"),
            F.expr("map_from_entries(collect_list(struct(slot, count))) AS counts"),
        )
        .selectExpr("comm_pick", "rides", f"{shares_expr} AS vector"),
        "profiles",
    )
    assignments = k_means(profiles, num_clusters, weight="rides")
    first_areas = assignments.groupBy("cluster").agg(
        F.min("comm_pick").alias("first_area")
    )
    cluster_order = first_areas.agg(
        F.expr("sort_array(collect_list(struct(first_area, cluster))).cluster")
    ).scalar()
    cluster_id = (array_position(cluster_order, col("cluster")) - 1).cast("int")
    return assignments.select(
        "comm_pick", "rides", cluster_id.alias("cluster"), "distance"
    )
