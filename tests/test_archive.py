"""Test that archive scoring avoids shuffling duplicated measures and long taxi ids. All input is synthetic."""

from __future__ import annotations

import hashlib
import random
from datetime import datetime, timedelta

from curbcast.model import AREA, MEASURES
from curbcast.plans.forecast import MATCH_KEYS, match_archive_to_history, match_archive
from curbcast.plans.hourly import (
    compute_hourly_metrics,
    compute_hourly_metrics_by_grain,
)
from curbcast.plans.trips import clean_rides
from curbcast.queries.workspace import Workspace
from tests.compare import assert_same_rows
from tests.samples import (
    make_response_body,
    make_df,
    append_input_file,
    point,
    report,
    responses,
    make_trip,
)
from tests.shuffles import measure_shuffle_bytes

MONDAY = datetime(2020, 1, 6, 8)


def test_measures_shared_across_limits_are_not_reshuffled(spark, tmp_path):
    uniform = random.Random(0).uniform
    hours = [MONDAY + timedelta(hours=hour) for hour in range(12)]
    pickups = [(hour, str(area)) for hour in hours for area in range(60)]
    append_input_file(
        tmp_path,
        "trips",
        [
            make_trip(hour, comm_pick=area, fare=uniform(5, 20), dist=uniform(1, 9))
            for hour, area in pickups
        ],
    )
    append_input_file(tmp_path, "weather_obs", [report(hour) for hour in hours])
    temp_extremes = [
        (point(MONDAY, low), point(MONDAY, high))
        for low in range(-30, 30, 10)
        for high in range(40, 120, 10)
    ]
    append_input_file(
        tmp_path,
        "forecast_payloads",
        responses(
            *[make_response_body(*map(point, hours), *pair) for pair in temp_extremes]
        ),
    )
    points_df, history_df = Workspace(spark, str(tmp_path)).points_and_history(AREA)
    columns = ("payload_id", "step", *AREA.keys, *MEASURES)
    baseline_df = points_df.join(
        match_archive_to_history(points_df, history_df).hint("merge"), list(MATCH_KEYS)
    ).select(*columns)
    optimized_df = match_archive(points_df, history_df).select(*columns)
    assert measure_shuffle_bytes(
        spark, optimized_df.toArrow
    ) < 0.6 * measure_shuffle_bytes(spark, baseline_df.toArrow)
    assert_same_rows(optimized_df, baseline_df)


def test_single_grain_metrics_count_taxis_without_shuffling_full_ids(spark):
    taxi_ids = [hashlib.shake_128(str(i).encode()).hexdigest(250) for i in range(1000)]
    rides_df = clean_rides(
        make_df(
            spark,
            "trips",
            [
                make_trip(taxi=taxi_id)
                for taxi_id in (*taxi_ids, None, "", "a", "a", "a ", "A")
            ],
        )
    )
    hourly_df = compute_hourly_metrics_by_grain(rides_df, [AREA])[AREA]
    assert measure_shuffle_bytes(spark, hourly_df.collect) < 0.5 * sum(
        map(len, taxi_ids)
    )
    assert_same_rows(hourly_df, compute_hourly_metrics(rides_df, AREA))
