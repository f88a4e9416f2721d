"""Tests that wait times are independent of time bucket boundaries and trip ids are shuffled once. All trips are synthetic."""

from __future__ import annotations

import hashlib
import random
from datetime import datetime, timedelta

from curbcast.plans.trips import clean_rides
from curbcast.plans.waits import find_next_fares
from curbcast.queries.fleet import cab_wait_times
from tests.compare import assert_same_rows, run_sql
from tests.samples import (
    make_df,
    append_input_file,
    report,
    make_trip,
    collect_sorted_tuples,
)
from tests.shuffles import measure_shuffle_bytes

MONDAY = datetime(2020, 1, 6)


def test_multi_day_ride_prevents_shift_breaks_on_later_days(spark):
    start_and_duration_hours = {
        "a": (23, 50),
        "b": (30, 0),
        "c": (40, 0),
        "d": (75, 0),
        "e": (78, 0),
        "f": (79, 0),
    }
    trips = [
        make_trip(
            MONDAY + timedelta(hours=start_hour),
            dur=3600 * duration_hours,
            comm_pick=area,
            comm_drop=area,
        )
        for area, (start_hour, duration_hours) in start_and_duration_hours.items()
    ]
    next_fares_df = find_next_fares(clean_rides(make_df(spark, "trips", trips * 2)))
    expected = [
        ("a", "b"),
        ("b", "c"),
        ("c", "d"),
        ("d", None),
        ("e", "f"),
        ("f", None),
    ]
    assert (
        collect_sorted_tuples(next_fares_df, "comm_drop", "next.comm_pick") == expected
    )
    assert find_next_fares(clean_rides(make_df(spark, "trips", []))).isEmpty()


def test_wait_times_match_reference_sql_with_ties_duplicates_and_nulls(spark, tmp_path):
    choice = random.Random(0).choice
    start_times = [
        MONDAY + timedelta(days=day, hours=hour)
        for day in (0, 1, 2, 5, 9)
        for hour in (0, 2, 7, 22, 23.75)
    ]
    areas = [None, "", "8", "08"]
    trips = [
        make_trip(
            choice([*start_times, None, "N/A"]),
            id=choice(["", "a", "B", "é"]),
            taxi=choice([None, "", "a", "B", *"AAAAAA"]),
            dur=choice([None, -5, 0.5, 900, 901] * 20 + [30_000, 100_000]),
            comm_pick=choice(areas),
            comm_drop=choice(areas),
        )
        for _ in range(500)
    ]
    append_input_file(tmp_path, "trips", trips)
    append_input_file(tmp_path, "trips", trips[:200])
    append_input_file(
        tmp_path,
        "weather_obs",
        [report(choice(start_times), precip=choice([None, 0.1, 1])) for _ in range(20)],
    )
    assert_same_rows(
        cab_wait_times(spark, str(tmp_path)), run_sql("cab_wait_times", tmp_path)
    )


def test_trip_ids_are_shuffled_once(spark):
    trip_ids = [hashlib.shake_128(str(i).encode()).hexdigest(250) for i in range(2000)]
    trips = [
        make_trip(MONDAY + timedelta(minutes=30 * i), id=trip_id)
        for i, trip_id in enumerate(trip_ids)
    ]
    next_fares_df = find_next_fares(clean_rides(make_df(spark, "trips", trips))).select(
        "ends", "next.begins"
    )
    assert measure_shuffle_bytes(spark, next_fares_df.collect) < 1.5 * sum(
        map(len, trip_ids)
    )
