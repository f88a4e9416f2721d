"""Boundary tests for the cleaning, binning and matching rules, using hand-calculated expected values."""

from __future__ import annotations

from datetime import datetime

import pytest
from pytest import approx

from curbcast.functions.bins import FORECAST_BINS, HISTORY_BINS
from curbcast.functions.labels import (
    dated_time_label,
    hover_summary,
    long_time_label,
    short_time_label,
)
from curbcast.functions.parsing import parse_area_id, parse_number
from curbcast.model import AREA, BUCKET, CITY, GRAINS, MEASURES, RateRule, Rules
from curbcast.plans import dashboard, enrichment, fleet
from curbcast.plans.forecast import score
from curbcast.plans.history import build_histories
from curbcast.plans.hourly import compute_hourly_metrics
from curbcast.plans.points import extract_forecast_points
from curbcast.plans.trips import clean_rides
from curbcast.plans.weather import bin_reports
from tests.samples import (
    make_response_body,
    make_df,
    point,
    report,
    responses,
    make_trip,
    collect_sorted_tuples,
)


def evaluate(spark, schema: str, values: list, expression) -> list:
    return [
        row[0]
        for row in make_df(spark, schema, [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def make_clean_rides(spark, *trips, **options):
    return clean_rides(make_df(spark, "trips", trips), **options)


class TestFromTripsToForecast:
    """End-to-end tests that use six trips on two Mondays to forecast a third Monday."""

    @pytest.fixture(scope="class")
    @classmethod
    def history(cls, spark):
        rides_df = make_clean_rides(
            spark,
            make_trip(datetime(2020, 1, 6, 8, 0), tip=2),
            make_trip(datetime(2020, 1, 6, 8, 45), dur=60, dist=0.5, fare=18, toll=3),
            make_trip(
                datetime(2020, 1, 6, 8, 30), comm_pick="10", dur=1, dist=None, fare=6
            ),
            make_trip(
                datetime(2020, 1, 13, 8, 15),
                taxi="B",
                dur=1200,
                dist=5,
                fare=16,
                tip=3,
                extra=1,
            ),
            make_trip(datetime(2020, 1, 13, 8, 45), taxi="B", trip_tot=500),
            make_trip(datetime(2020, 1, 13, 9, 0), taxi="C"),
        )
        observations = [
            report(datetime(2020, 1, 6, 8, 53), 25, None),
            report(datetime(2020, 1, 13, 8, 53), 34, 0),
            report(datetime(2020, 1, 13, 9, 10), 34, 0.5, report="FM-16"),
        ]
        return build_histories(
            rides_df, bin_reports(make_df(spark, "weather_obs", observations)), GRAINS
        )

    @pytest.fixture(scope="class")
    @classmethod
    def points(cls, spark):
        body = make_response_body(
            point(datetime(2020, 1, 20, 8, 17), 31),
            point(datetime(2020, 1, 20, 9), 25, rain=0.3),
        )
        return extract_forecast_points(
            make_df(spark, "forecast_payloads", responses(body))
        )

    def test_history(self, history):
        assert collect_sorted_tuples(history[AREA], "comm_pick", *MEASURES) == [
            approx(("10", 1, 6, 4, 1, 1, 6, 1)),
            approx(("8", 1, 25, 8.5, 2.05, 1.5, 17.5, 2)),
        ]
        assert collect_sorted_tuples(history[CITY]) == [
            approx((30, 0, 1, 8, 1, 28, 7, 1.7, 2, 16, 2))
        ]

    def test_points(self, points):
        assert collect_sorted_tuples(points, "time", "lead_hours", *BUCKET, "crit") == [
            (datetime(2020, 1, 20, 8, 17), 0, 30, 0, 1, 8, 81030),
            (datetime(2020, 1, 20, 9), 1, 20, 0.4, 1, 9, -91020.04),
        ]

    def test_wet_point_falls_back_to_dry_bucket(self, history, points):
        assert collect_sorted_tuples(
            score(points, history[CITY], CITY), "step", "d_hr_cab"
        ) == [(0, 28), (1, 28)]

    def test_preserves_rows_for_area_without_history(self, history, points):
        forecast_df = score(points, history[AREA], AREA)
        assert (
            collect_sorted_tuples(forecast_df, "comm_pick", "d_hr_cab")
            == [(8, 25)] * 2 + [(9, None)] * 2 + [(10, 6)] * 2
        )


def test_keeps_only_non_null_totals_below_limit(spark):
    rides_df = make_clean_rides(
        spark,
        *[
            make_trip(id=str(total), trip_tot=total)
            for total in (499.99, 500, None, -1, 0)
        ],
    )
    assert collect_sorted_tuples(rides_df, "id") == [("-1",), ("0",), ("499.99",)]


def test_rates_are_capped_and_use_defaults_for_small_denominators(spark):
    rides_df = make_clean_rides(
        spark,
        make_trip(id="a", fare=3, dist=0.2, dur=1),
        make_trip(id="b", fare=3, dist=0.1, dur=2),
        make_trip(id="c", fare=-3, dist=1, dur=120),
    )
    assert collect_sorted_tuples(rides_df, "id", "permile", "permin") == [
        approx(("a", 15, 1)),
        ("b", 4, 5),
        ("c", -3, -1.5),
    ]


def test_double_precision_distance_at_threshold_uses_default_rate(spark):
    trips_df = (
        make_df(spark, "trips", [make_trip()])
        .drop("dist")
        .selectExpr("*", "0.2D AS dist")
    )
    assert collect_sorted_tuples(clean_rides(trips_df), "permile") == [(4,)]


def test_rules_are_configurable(spark):
    rules = Rules(max_total=1000, per_mile=RateRule(guard=0, cap=3, default=0))
    assert collect_sorted_tuples(
        make_clean_rides(spark, make_trip(trip_tot=700), rules=rules), "permile"
    ) == [(3,)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("01/02/2020 12:15:07 AM", datetime(2020, 1, 2, 0, 15, 7)),
        ("01/02/2020 12:15:00 pm", datetime(2020, 1, 2, 12, 15)),
        ("03/08/2020 02:30:00 AM", datetime(2020, 3, 8, 2, 30)),
        ("02/29/2019 01:00:00 AM", None),
        ("01/02/2020 00:15:00 AM", None),
        ("01/02/2020 01:15:60 AM", None),
        ("1/2/2020 1:15:00 PM", None),
    ],
)
def test_start_times_are_parsed_strictly(spark, text, expected):
    assert collect_sorted_tuples(
        make_clean_rides(spark, make_trip(text)), "start_time"
    ) == [(expected,)]


def test_numbers_are_parsed_strictly(spark):
    raw_values = [
        "12",
        "-0.5",
        ".5",
        " 7 ",
        "1e2",
        "1e99",
        "NaN",
        "Infinity",
        "12f",
        "0x10",
        "1,200",
        "",
        None,
    ]
    assert (
        evaluate(spark, "text string", raw_values, parse_number("text", "float"))
        == [12, -0.5, 0.5, 7, 100] + [None] * 8
    )


def test_area_ids_are_up_to_four_ascii_digits(spark):
    raw_values = ["8", "0008", "12345", "-1", "8 ", "8\n", "８", ""]
    assert (
        evaluate(spark, "text string", raw_values, parse_area_id("text"))
        == [8, 8] + [None] * 6
    )


@pytest.mark.parametrize(
    ("binning", "column", "values", "bin_name", "expected"),
    [
        (
            HISTORY_BINS,
            "tdry float",
            [45, 55, -5, -3, None],
            "trnd",
            [50, 60, -10, 0, None],
        ),
        (FORECAST_BINS, "tdry double", [45, 55, -5, 45.01], "trnd", [40, 60, 0, 50]),
        (
            HISTORY_BINS,
            "precip double",
            [0, 0.01, 0.2, 0.3, -0.1],
            "prnd",
            [0, 0.2, 0.2, 1, 1],
        ),
        (HISTORY_BINS, "precip float", [0.2], "prnd", [1]),
        (
            FORECAST_BINS,
            "precip double",
            [0, 0.2, 0.21, 0.6, 1.1],
            "prnd",
            [0, 0.2, 0.4, 0.6, 1.2],
        ),
    ],
)
def test_bins(spark, binning, column, values, bin_name, expected):
    assert evaluate(spark, column, values, binning.columns()[bin_name]) == expected


def test_income_per_cab_is_null_for_hour_without_cab_ids(spark):
    assert collect_sorted_tuples(
        compute_hourly_metrics(make_clean_rides(spark, make_trip(taxi=None)), CITY),
        "taxis",
        "d_hr_cab",
    ) == [(0, None)]


@pytest.mark.parametrize(
    ("temperatures", "buckets", "taken"),
    [
        pytest.param(
            [40, 30, 50],
            [(30, 0, 1, 8), (50, 0, 1, 8)],
            0,
            id="a tie goes to the lower key",
        ),
        pytest.param(
            [40, 30],
            [(50, 0, 1, 8), (40, 0, 1, 7)],
            1,
            id="a bucket outside the limits is no candidate",
        ),
        pytest.param(
            [40], [(None, 0, 1, 8), (40, 0, 2, 8)], None, id="no candidates give nulls"
        ),
    ],
)
def test_point_matches_nearest_candidate_bucket(spark, temperatures, buckets, taken):
    body = make_response_body(
        *[
            point(datetime(2020, 1, 20, 8 + step), temp)
            for step, temp in enumerate(temperatures)
        ]
    )
    indexed_buckets = [(*bucket, index) for index, bucket in enumerate(buckets)]
    history_df = make_df(
        spark,
        "trnd double, prnd double, day int, hour int, number int",
        indexed_buckets,
    )
    history_df = history_df.selectExpr(
        *BUCKET, *[f"number AS {measure}" for measure in MEASURES]
    )
    forecast_df = score(
        extract_forecast_points(make_df(spark, "forecast_payloads", responses(body))),
        history_df,
        CITY,
    )
    assert collect_sorted_tuples(forecast_df.filter("step = 0"), "rides") == [(taken,)]


def test_nearest_dry_ride_is_selected_by_exact_distance_difference(spark):
    """Stored as floats, 1.1 is slightly closer to 0.6 than 0.1 is. 32-bit subtraction would produce a tie."""
    wet_time = datetime(2020, 1, 6, 8)
    dry_time = datetime(2020, 1, 7, 8)
    rides_df = make_clean_rides(
        spark,
        make_trip(wet_time, dist=0.6),
        make_trip(dry_time, id="short", dist=0.1),
        make_trip(dry_time, id="long", dist=1.1),
    )
    reports_df = bin_reports(
        make_df(spark, "weather_obs", [report(wet_time, precip=1), report(dry_time)])
    )
    assert collect_sorted_tuples(
        enrichment.match_wet_to_dry_rides(rides_df, reports_df), "match_id"
    ) == [("long",)]


def test_extreme_duration_clamps_shift_end_to_max_timestamp(spark):
    shifts_df = fleet.summarize_shifts(
        fleet.merge_into_shifts(
            fleet.build_ride_intervals(make_clean_rides(spark, make_trip(dur=1e30)))
        )
    )
    assert collect_sorted_tuples(shifts_df, "shift_end") == [
        (datetime(9999, 12, 31, 23, 59, 59),)
    ]


def test_time_labels(spark):
    times = [
        datetime(2024, 1, 7, 15, 59),
        datetime(2020, 3, 8, 2, 30),
        datetime(2024, 1, 8),
        datetime(2024, 1, 8, 12),
    ]
    schema = "time timestamp_ntz"
    expected = ["Sun 3 PM", "Sun 2 AM", "Mon 12 AM", "Mon 12 PM"]
    assert evaluate(spark, schema, times, short_time_label("time")) == expected
    assert evaluate(spark, schema, times[:1], long_time_label("time")) == [
        "Sunday, 3 PM"
    ]
    assert evaluate(spark, schema, times[:1], dated_time_label("time")) == [
        "Jan 7, 3 PM"
    ]


def test_hover_summary(spark):
    schema = "d_mile double, d_min double, d_ride double, rides double"
    df = make_df(spark, schema, [(0.125, -2, 1234.5, 2.5), (1, None, 1, 1)])
    expected = "<br>$0.12/mile<br>$-2.00/minute<br>$1,234.50/ride<br>2 rides/hour"
    assert collect_sorted_tuples(df.select(hover_summary())) == [(None,), (expected,)]


def test_colour_ranges_skip_nulls_and_may_be_inverted(spark):
    values_df = make_df(spark, "value double", [(1,), (2,), (10,), (None,)])
    forecast_df = values_df.selectExpr(
        "1 AS payload_id", *[f"value AS {measure}" for measure in MEASURES]
    )
    ranges = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            dashboard.compute_colour_ranges(forecast_df).drop("payload_id")
        )
    }
    assert ranges["d_mile"] == approx((3, 1.1, 9.2, 1, 10))
    assert ranges["rides"] == approx((3, None, 9.84, 20, 10))


def test_map_layer_selects_step_and_validates_metric(spark):
    schema = "step int, comm_pick int, time timestamp_ntz, rides double"
    forecast_df = make_df(
        spark, schema, [(0, 1, None, 5), (1, 1, None, 7), (1, 2, None, 9)]
    )
    boundaries_df = make_df(spark, "area_boundaries", [("1", "NORTH", "{}")])
    assert collect_sorted_tuples(
        dashboard.build_map_layer(forecast_df, boundaries_df, step=1, metric="rides"),
        "value",
    ) == [(7,)]
    with pytest.raises(ValueError, match="metric must be one of"):
        dashboard.build_map_layer(forecast_df, boundaries_df, metric="tips")
