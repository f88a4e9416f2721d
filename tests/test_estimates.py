"""Tests that sketch-based estimates match exact results within their documented error bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pytest import approx

from curbcast.model import CITY
from curbcast.plans import estimates
from curbcast.queries.catalog import QUERIES
from tests.compare import run_sql


def assert_within_ranks(
    estimate: float, values: pd.Series, quantile: float, slack: float
) -> None:
    sorted_values = np.sort(values)
    rank_bounds = math.floor((quantile - slack) * len(sorted_values)), math.ceil(
        (quantile + slack) * len(sorted_values)
    )
    low, high = sorted_values[np.clip(rank_bounds, 1, len(sorted_values)) - 1]
    assert low - 1e-9 <= estimate <= high + 1e-9


def test_active_cabs(spark, folder):
    rides = (
        run_sql("trips_clean", folder)
        .to_pandas()
        .dropna(subset="startrnd")
        .fillna({"comm_pick": "none"})
    )
    rides["date"] = rides["startrnd"].dt.normalize()
    rides_by_area = dict(list(rides.groupby("comm_pick")))
    actual = (
        QUERIES["approx_active_cabs"](spark, str(folder))
        .fillna({"comm_pick": "none"})
        .collect()
    )
    assert len(actual) == rides.groupby(["comm_pick", "date"]).ngroups
    for row in actual:
        area_rides = rides_by_area[row.comm_pick]
        window_rides = area_rides[
            (pd.Timestamp(row.ride_date) - area_rides["date"]).dt.days.between(0, 29)
        ]
        assert row.rides_30d == len(window_rides)
        assert row.cabs_30d == approx(window_rides["taxi"].nunique(), rel=0.05, abs=1)


def test_cab_estimates_are_accurate_at_high_cardinality(spark):
    rides = spark.range(300_000).selectExpr(
        "string(id % 100000) AS taxi",
        "'8' AS comm_pick",
        "timestampadd(DAY, id div 60000, TIMESTAMP_NTZ '2020-01-01 08:00:00') AS startrnd",
        *[f"1D AS {column}" for column in ("total", "permile", "permin")],
    )
    hourly = estimates.estimate_hourly_metrics(rides, CITY).collect()
    assert [row.taxis for row in hourly] == approx([60_000] * 5, rel=0.04)
    trailing = estimates.trailing_active_cabs(rides).orderBy("ride_date").collect()
    assert [row.cabs_30d for row in trailing] == approx(
        [60_000] + [100_000] * 4, rel=0.04
    )


def test_ride_pay_quantiles(spark, folder):
    rides = (
        run_sql("trips_clean", folder)
        .to_pandas()
        .dropna(subset="startrnd")
        .fillna({"comm_pick": "none"})
    )
    groups = dict(list(rides.groupby(["comm_pick", rides["startrnd"].dt.hour])))
    actual = (
        QUERIES["approx_rate_quantiles"](spark, str(folder))
        .fillna({"comm_pick": "none"})
        .collect()
    )
    assert len(actual) == 3 * len(groups)
    for row in actual:
        values = groups[row.comm_pick, row.hour][row.metric]
        assert row.n == len(values)
        for estimate, quantile in ((row.q05, 0.05), (row.q50, 0.5), (row.q95, 0.95)):
            assert_within_ranks(estimate, values, quantile, slack=0.01)
