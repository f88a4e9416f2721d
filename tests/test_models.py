"""Tests for the ML and iterative queries against reference solutions and holdout data."""

from __future__ import annotations

import itertools
import json
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod
from pytest import approx

from curbcast.model import HOLDOUT_START, HOURLY_SOURCE
from curbcast.plans import models, similarity
from curbcast.plans.completion import impute_missing_buckets
from curbcast.plans.history import AREA_BUCKET
from curbcast.plans.points import HISTORY_BIN_POINT_RULES, newest_points
from curbcast.plans.weather import bin_reports
from curbcast.queries.catalog import QUERIES
from curbcast.queries.workspace import Workspace
from tests.compare import assert_same_rows, run_sql
from tests.samples import (
    make_response_body,
    make_df,
    point,
    report,
    responses,
    collect_sorted_tuples,
)


def result(spark, folder, query_name: str) -> pd.DataFrame:
    return QUERIES[query_name](spark, str(folder)).toArrow().to_pandas()


def relative_error(predictions: pd.DataFrame) -> float:
    """Return the ratio of the model's mean squared error to the baseline's."""
    return ((predictions["predicted"] - predictions["rides"]) ** 2).sum() / (
        (predictions["baseline"] - predictions["rides"]) ** 2
    ).sum()


def test_demand_model_on_holdout_year(spark, folder):
    facts = (
        run_sql("hourly_area_weather", folder)
        .to_pandas()
        .dropna(subset=["comm_pick", "tdry"])
    )
    train = facts[facts["startrnd"] < HOLDOUT_START]
    holdout = facts[facts["startrnd"] >= HOLDOUT_START]
    actual = result(spark, folder, "learned_area_demand")
    input_cols = ["startrnd", "comm_pick", "tdry", "precip", "rides"]
    assert sorted(actual[input_cols].itertuples(index=False)) == sorted(
        holdout[input_cols].itertuples(index=False)
    )
    baseline = (
        actual["comm_pick"]
        .map(train.groupby("comm_pick")["rides"].mean())
        .fillna(train["rides"].mean())
    )
    assert list(actual["baseline"]) == approx(list(baseline))
    assert (actual["predicted"] >= 1).all()
    assert relative_error(actual) <= 1.25


@pytest.mark.parametrize(("scale", "at_most"), [("sf0.01", 1.01), ("sf0.1", 0.98)])
def test_demand_model_improves_on_baseline_with_more_data(
    spark, data_root, scale, at_most
):
    assert (
        relative_error(result(spark, data_root / scale, "learned_area_demand"))
        <= at_most
    )


def test_demand_model_has_no_holdout_leakage(spark):
    hours = [datetime(2019, 12, 30, 8), datetime(2020, 1, 6, 8)]
    reports_df = bin_reports(
        make_df(spark, "weather_obs", [report(hour) for hour in hours])
    )

    def predict(*rows: tuple) -> list[tuple]:
        area_hours_df = make_df(
            spark, "startrnd timestamp_ntz, comm_pick string, rides bigint", rows
        )
        return collect_sorted_tuples(
            models.predict_demand(area_hours_df, reports_df), "baseline", "predicted"
        )

    assert predict((hours[0], "8", 3), (hours[1], "8", 900), (hours[1], "new", 1)) == [
        (3, 3),
        (3, 3),
    ]
    assert predict((hours[1], "8", 900)) == [(None, None)]


def test_demand_model_trains_only_on_observed_weather(spark):
    mondays = [datetime(2019, 1, 7, 8) + timedelta(weeks=week) for week in range(53)]
    busy_hours = mondays[::2]
    quiet_hours = mondays[1::2]
    busy_reports = [
        report(hour, *weather)
        for hour in busy_hours
        for weather in ((20, 0.1), (40, 0))
    ]
    reports_df = bin_reports(
        make_df(
            spark,
            "weather_obs",
            busy_reports + [report(hour, 40, 0.1) for hour in quiet_hours],
        )
    )
    rows = [(hour, "8", 30 if hour in busy_hours else 2) for hour in mondays]
    area_hours_df = make_df(
        spark, "startrnd timestamp_ntz, comm_pick string, rides bigint", rows
    )
    assert (
        collect_sorted_tuples(
            models.predict_demand(area_hours_df, reports_df), "predicted"
        )
        == [approx((30,), rel=0.01)] * 2
    )


def test_temperature_regression_is_numerically_stable_for_near_constant_forecasts(
    spark,
):
    hours = [datetime(2020, 1, 6, hour) for hour in range(3)]
    temperatures = [90.01, 90.02, 90.03]
    rows = list(zip(hours, temperatures, [1] * 3))
    points_df = make_df(
        spark,
        "target_hour timestamp_ntz, tdry double, lead_hours int",
        rows + rows[:1] * 3000,
    )
    observations = [report(hour, 80 + index) for index, hour in enumerate(hours)]
    reports_df = bin_reports(
        make_df(spark, "weather_obs", observations + observations[:1] * 3000)
    )
    assert models.fit_temperature_corrections(
        points_df, reports_df
    ).first().slope == approx(100, rel=1e-9)


def test_areas_are_assigned_to_nearest_centroid(spark, folder):
    rides = (
        run_sql("trips_clean", folder)
        .to_pandas()
        .dropna(subset=["startrnd", "comm_pick"])
    )
    counts = pd.crosstab(
        rides["comm_pick"],
        rides["startrnd"].dt.weekday * 24 + rides["startrnd"].dt.hour,
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)
    actual = (
        result(spark, folder, "learned_area_clusters")
        .set_index("comm_pick")
        .sort_index()
    )
    centroids = profiles.groupby(actual["cluster"]).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert list(actual["rides"]) == list(counts.sum(axis=1))
    assert list(actual["cluster"].drop_duplicates()) == [0, 1, 2, 3]
    assert list(actual["distance"]) == approx(
        list(distances[range(len(actual)), actual["cluster"]]), abs=1e-9
    )
    assert list(actual["distance"]) == approx(list(distances.min(axis=1)), abs=1e-9)


def test_clusters_do_not_depend_on_partitioning(spark, awkward_folder, with_setting):
    rides_df = Workspace(spark, str(awkward_folder)).rides()
    expected = models.cluster_areas(rides_df).toArrow()
    with_setting("spark.sql.adaptive.enabled", "false")
    assert_same_rows(models.cluster_areas(rides_df.repartition(7)), expected)


class TestHistoryCompletion:
    def test_imputes_exactly_the_missing_buckets(self, spark, awkward_folder):
        history = (
            run_sql("area_history", awkward_folder)
            .to_pandas()
            .dropna(subset=["trnd", "comm_pick"])
        )
        history = history[history["comm_pick"].str.fullmatch("[0-9]{1,4}")].astype(
            {"comm_pick": int}
        )
        observed_buckets = set(
            history[list(AREA_BUCKET)].itertuples(index=False, name=None)
        )
        all_buckets = {
            (*bucket[:-1], area)
            for bucket in observed_buckets
            for area in set(history["comm_pick"])
        }
        actual = result(spark, awkward_folder, "learned_history_completion")
        assert sorted(
            actual[list(AREA_BUCKET)].itertuples(index=False, name=None)
        ) == sorted(all_buckets - observed_buckets)
        assert (
            np.isfinite(actual[list(HOURLY_SOURCE)]).all(axis=None)
            and (actual["rides"] >= 1).all()
        )

    @pytest.mark.parametrize(
        "swing",
        [lambda day, hour: math.cos(math.pi * hour / 12), lambda day, hour: day - 2],
        ids=["by night", "by weekday"],
    )
    def test_learns_opposite_seasonality_for_two_area_groups(self, spark, swing):
        def compute_expected_rides(area: int, day: int, hour: int) -> float:
            return (10 + area) * math.exp(swing(day, hour) * (1 if area % 2 else -1))

        rng = random.Random(5)
        buckets = [
            bucket
            for bucket in itertools.product(range(30), (1, 2, 3), range(24))
            if rng.random() < 0.7
        ]
        rows = [
            (str(area), day, hour, compute_expected_rides(area, day, hour))
            for area, day, hour in buckets
        ]
        history_df = make_df(
            spark, "comm_pick string, day int, hour int, value double", rows
        )
        measure_exprs = [f"value AS {name}" for name in HOURLY_SOURCE]
        imputed_df = impute_missing_buckets(
            history_df.selectExpr(
                "*", "30D AS trnd", "0D AS prnd", "20L AS avged_over", *measure_exprs
            )
        )
        errors = [
            abs(
                row.rides / compute_expected_rides(row.comm_pick, row.day, row.hour) - 1
            )
            for row in imputed_df.collect()
        ]
        assert np.mean(errors) < 0.2

    def test_outperforms_area_means_on_holdout_buckets(self, spark, data_root):
        history_df = spark.createDataFrame(
            run_sql("area_history", data_root / "sf0.1")
        ).where("comm_pick RLIKE '^[1-9]'")
        is_holdout = pmod(F.hash(*AREA_BUCKET), lit(5)) == 0
        train_df = history_df.where(~is_holdout)
        imputed_df = impute_missing_buckets(train_df).withColumn(
            "comm_pick", col("comm_pick").cast("string")
        )
        area_means_df = train_df.groupBy("comm_pick").agg(
            *[avg(name).alias(name) for name in HOURLY_SOURCE]
        )
        comparison_df = (
            history_df.where(is_holdout)
            .alias("truth")
            .join(imputed_df.alias("model"), list(AREA_BUCKET))
            .join(area_means_df.alias("mean"), "comm_pick")
        )
        mse_ratio_template = "avg(pow(model.{0} - truth.{0}, 2)) / avg(pow(mean.{0} - truth.{0}, 2)) AS {0}"
        mse_ratios = comparison_df.selectExpr(
            *map(mse_ratio_template.format, HOURLY_SOURCE)
        ).first()
        assert (
            mse_ratios.rides < 0.9
            and mse_ratios.taxis < 0.92
            and mse_ratios.d_min < 0.92
        )
        # The other three rates barely depend on time or weather, so the area mean is already near-optimal.
        assert max(mse_ratios) < 1.005

    def test_preserves_negative_rates_from_refunds(self, spark):
        history_df = make_df(spark, "comm_pick string, hour int", [("1", 0), ("2", 1)])
        measure_exprs = [
            f"{-4 if name.startswith('d_') else 2}D AS {name}" for name in HOURLY_SOURCE
        ]
        history_df = history_df.selectExpr(
            "*",
            "1 AS day",
            "30D AS trnd",
            "0D AS prnd",
            "1L AS avged_over",
            *measure_exprs,
        )
        assert (
            collect_sorted_tuples(impute_missing_buckets(history_df), "rides", "d_ride")
            == [(2, -4)] * 2
        )


class TestSimilarityWeights:
    """Tests on synthetic hourly data where rides depend only on hour of day and income only on rain."""

    @pytest.fixture(scope="class")
    @classmethod
    def sums(cls, spark):
        rng = random.Random(9)
        rows = []
        for area, hour_offset in itertools.product((1, 2), range(0, 3 * 8760, 5)):
            ts = datetime(2018, 1, 1) + timedelta(hours=hour_offset)
            trnd = rng.choice([20, 30, 40])
            prnd = rng.choice([0, 0, 0.2, 1])
            rides = 50 + 40 * (ts.hour % 2) + rng.gauss(0, 5)
            income = 20 + 30 * (prnd == 0.2) + rng.gauss(0, 5)
            rows.append(
                (ts, area, trnd, prnd, ts.isoweekday(), ts.hour, 1, rides, income)
            )
        key_schema = "startrnd timestamp_ntz, comm_pick int, trnd double, prnd double, day int, hour int"
        return similarity.compute_period_sums(
            make_df(
                spark,
                f"{key_schema}, reports bigint, rides double, d_hr_cab double",
                rows,
            )
        )

    def test_only_predictive_feature_gets_high_weight(self, sums):
        fits_by_measure = {
            row.measure: row for row in similarity.learn_weights(sums).collect()
        }
        for measure, feature in (("rides", "hour"), ("d_hr_cab", "rain")):
            weights = {
                name: fits_by_measure[measure][f"{name}_weight"]
                for name in ("hour", "day", "temperature", "rain")
            }
            assert weights.pop(feature) == max(similarity.CANDIDATE_WEIGHTS)
            assert max(weights.values()) <= 0.3
            assert (
                fits_by_measure[measure].holdout_rmse
                < fits_by_measure[measure].key_holdout_rmse
            )

    def test_forecast_uses_learned_weights(self, spark, sums):
        body = make_response_body(
            point(datetime(2020, 1, 20, 8), 95),
            point(datetime(2020, 1, 20, 9), 30, rain=0.1),
        )
        points_df = newest_points(
            make_df(spark, "forecast_payloads", responses(body)),
            HISTORY_BIN_POINT_RULES,
        )
        actual = collect_sorted_tuples(
            similarity.compute_weighted_forecast(points_df, sums),
            "step",
            "rides",
            "d_hr_cab",
        )
        assert (
            actual
            == [approx((0, 50, 20), abs=6)] * 2 + [approx((1, 90, 50), abs=6)] * 2
        )


def test_learned_weights_outperform_key_baseline_on_sample_tables(spark, data_root):
    fits = result(spark, data_root / "sf0.01", "learned_similarity_weights")
    assert sorted(fits["measure"]) == sorted(similarity.LEARNED_MEASURES)
    assert (fits["holdout_rmse"] < fits["key_holdout_rmse"]).all()
