"""Tests for the physical plan properties that determine whether the queries scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame

from curbcast.model import AREA, GRAINS
from curbcast.plans.forecast import filter_history_by_range
from curbcast.plans.history import build_histories
from curbcast.plans.hourly import aggregate_cab_hours, rollup_metrics_by_grain
from curbcast.queries.catalog import QUERIES
from curbcast.queries.workspace import Workspace, union_by_grain
from curbcast.sources import scratch


def get_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the current query plan, excluding the initial plan section that AQE appends."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue().split("== Initial Plan ==")[0]


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return get_plan(df)


@pytest.fixture(scope="module")
def work(spark, data_root) -> Workspace:
    return Workspace(spark, str(data_root / "sf0.001"))


def test_history_prunes_columns_and_pushes_down_filters(work):
    plan = get_plan(
        build_histories(work.rides(), work.reports(), [AREA])[AREA], "formatted"
    )
    assert [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ] == [
        [
            "taxi",
            "start_str",
            "dur",
            "dist",
            "comm_pick",
            "fare",
            "tip",
            "extra",
            "trip_tot",
        ],
        ["station", "date", "report", "tdry", "precip"],
    ]
    assert "LessThan(trip_tot,500.0)" in plan and "EqualTo(report,FM-15)" in plan


def test_both_histories_share_one_trip_scan_and_shuffle(work):
    plan = get_executed_plan(
        union_by_grain(build_histories(work.rides(), work.reports(), GRAINS))
    )
    assert plan.count("FileScan parquet [taxi") == 1
    assert plan.count("RLIKE(start_str") == 1
    assert (
        len(re.findall(r"- Exchange hashpartitioning\([^)]*\b(taxi|key)#", plan)) == 1
    )


def test_both_grains_share_one_scan_and_shuffle_of_materialized_cab_hours(work):
    cab_hours_df = scratch.materialize(
        aggregate_cab_hours(work.rides(), ["file_year", *AREA.keys]), "cab-hours"
    )
    plan = get_executed_plan(union_by_grain(rollup_metrics_by_grain(cab_hours_df)))
    assert plan.count("FileScan parquet") == 1
    assert (
        len(re.findall(r"- Exchange hashpartitioning\([^)]*\b(taxi|key)#", plan)) == 1
    )


def test_shuffled_cab_hours_are_aggregated_once_for_both_grains(work):
    cab_hours_df = scratch.materialize(
        aggregate_cab_hours(work.rides(), ["file_year", *AREA.keys]), "cab-hours"
    )
    assert (
        get_executed_plan(union_by_grain(rollup_metrics_by_grain(cab_hours_df))).count(
            "Generate explode("
        )
        == 1
    )


def test_exact_quantiles_avoid_rescanning_trips_and_shuffle_only_target_cells(
    spark, work
):
    result_df = QUERIES["trip_cap_quantiles"](spark, work.folder)
    assert result_df.inputFiles() and all(
        "quantile-" in path for path in result_df.inputFiles()
    )
    assert (
        "Exchange hashpartitioning"
        not in get_plan(result_df).split("BroadcastHashJoin")[1]
    )


def test_responses_are_parsed_once_and_never_shuffled(work):
    plan = get_plan(work.points().where("crit > 0 AND lead_hours < 5"))
    assert (
        plan.count("from_json(StructField(items,ArrayType(StructType") == 1
        and "Exchange" not in plan
    )
    assert plan.count("from_json") == get_plan(work.points()).count("from_json")


def test_forecast_range_filter_is_pushed_down_to_history_scan(work):
    plan = get_plan(
        filter_history_by_range(work.history(AREA), 2, 4, 30.0, 50.0), "formatted"
    )
    assert "GreaterThanOrEqual(day,2)" in plan and "LessThanOrEqual(trnd,50.0)" in plan


def test_nearest_weather_join_broadcasts_only_below_size_threshold(
    spark, work, monkeypatch
):
    assert "Exchange hashpartitioning" not in get_plan(
        QUERIES["trip_nearest_weather"](spark, work.folder)
    )
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 10)
    assert "Broadcast" not in get_plan(
        QUERIES["trip_nearest_weather"](spark, work.folder)
    )


@pytest.mark.parametrize("name", ["metric_value_ranges", "area_forecast_backtest"])
def test_archive_uses_sort_merge_join_with_distinct_point_matches(spark, work, name):
    result_df = QUERIES[name](spark, work.folder)
    assert any("alike-points" in path for path in result_df.inputFiles())
    assert re.search(r"SortMergeJoin \[[^]]*crit", get_plan(result_df))


@pytest.mark.parametrize(
    "name",
    [
        "area_demand_zero_filled",
        "forecast_revisions",
        "cab_shifts",
        "cab_wait_times",
    ],
)
def test_grids_and_matches_use_equi_joins_without_python_udfs(spark, work, name):
    plan = get_plan(QUERIES[name](spark, work.folder))
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|Python|Pandas", plan
    )


def test_trip_parsing_codegen_stays_below_jit_method_size_limit(work):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_plan(work.csv_files("taxi").read(), "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < 8000
