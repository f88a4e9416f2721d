"""Impute missing buckets in the area history with a factor model.

For each measure, the history is a sparse matrix of areas by buckets. The model has an effect for each area,
citywide time and weather effects, and interactions of area with hour, weekday and precipitation. Factors
whose variation is indistinguishable from noise are dropped, separately for each measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from curbcast.functions.aggregates import weighted_mean
from curbcast.functions.clock import explode_hours, explode_weekdays
from curbcast.model import BUCKET, HOURLY_SOURCE
from curbcast.operators.combine import repartition_across_cores
from curbcast.operators.factors import fit_factors
from curbcast.plans.forecast import with_area_ids
from curbcast.plans.history import AREA_BUCKET
from curbcast.sources.scratch import materialize

_MEASURES = list(HOURLY_SOURCE)
_TERMS = (
    ["comm_pick"],
    ["day", "hour"],
    ["trnd", "prnd"],
    ["comm_pick", "hour"],
    ["comm_pick", "day"],
    ["comm_pick", "prnd"],
)


def impute_missing_buckets(area_history: DataFrame) -> DataFrame:
    """Predict measures for each area id's missing buckets that have a known temperature and occur in another area.

    Like the observed measures, the predictions are conditional on the area having at least one ride that hour.
    """
    means = [weighted_mean(name, "avged_over").alias(name) for name in _MEASURES]
    observed = materialize(
        with_area_ids(area_history).groupBy(*AREA_BUCKET).agg(*means), "cells"
    )
    # Missing buckets are rare ones, so the fit weights rare and common observed buckets equally.
    model = fit_factors(observed, _MEASURES, _TERMS)

    buckets = observed.filter("trnd IS NOT NULL").select(*BUCKET).distinct()
    area_slots = (
        observed.select("comm_pick")
        .distinct()
        .withColumn("day", explode_weekdays())
        .withColumn("hour", explode_hours())
    )
    missing = (
        repartition_across_cores(buckets, "day", "hour")
        .join(area_slots, ["day", "hour"])
        .join(observed, list(AREA_BUCKET), "anti")
    )
    predicted = {name: f"fitted_{name}" for name in _MEASURES} | {
        "rides": "greatest(fitted_rides, 1)"
    }
    return model.predict(missing).selectExpr(
        *AREA_BUCKET, *[f"{sql} AS {name}" for name, sql in predicted.items()]
    )
