"""Tests that colour ranges for the full archive are computed exactly without shuffling per-forecast values."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from curbcast.model import AREA
from curbcast.plans import dashboard
from curbcast.plans.forecast import score
from curbcast.queries.catalog import QUERIES
from curbcast.queries.workspace import Workspace
from tests.compare import assert_same_rows, run_sql
from tests.samples import (
    make_response_body,
    append_input_file,
    point,
    report,
    responses,
    make_trip,
    collect_sorted_tuples,
)
from tests.shuffles import measure_shuffle_bytes


def test_values_are_not_shuffled_for_each_response(spark, tmp_path):
    rng = random.Random(5)
    response_count = 300
    areas = range(1, 41)
    hours = [datetime(2020, 1, 6) + timedelta(hours=offset) for offset in range(48)]
    rides = [
        make_trip(hour, comm_pick=str(area), fare=rng.uniform(5, 9))
        for hour in hours
        for area in areas
    ]
    bodies = [
        make_response_body(*[point(hour, rng.uniform(20, 40)) for hour in hours])
        for _ in range(response_count)
    ]
    append_input_file(tmp_path, "trips", rides)
    append_input_file(
        tmp_path,
        "weather_obs",
        [report(hour + timedelta(minutes=53)) for hour in hours],
    )
    append_input_file(tmp_path, "forecast_payloads", responses(*bodies))
    ranges_df = QUERIES["metric_value_ranges"](spark, str(tmp_path))
    value_count = (
        response_count * len(hours) * len(areas) * len(dashboard.COLOUR_QUANTILES)
    )
    assert measure_shuffle_bytes(spark, ranges_df.collect) < value_count
    assert_same_rows(ranges_df, run_sql("metric_value_ranges", tmp_path))


def test_batched_ranges_match_scored_archive_ranges(spark, awkward_folder):
    points_df, history_df = Workspace(spark, str(awkward_folder)).points_and_history(
        AREA
    )
    expected = collect_sorted_tuples(
        dashboard.compute_colour_ranges(score(points_df, history_df, AREA))
    )
    assert (
        expected
        and collect_sorted_tuples(
            dashboard.compute_colour_ranges_per_response(
                points_df, history_df, batch_size=1
            )
        )
        == expected
    )
