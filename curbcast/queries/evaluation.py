"""Queries that evaluate forecast accuracy and fit models to improve it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.jobs.history import read_history
from curbcast.model import AREA, CITY, GRAINS
from curbcast.plans import evaluation, models, similarity
from curbcast.queries.workspace import Workspace


def forecast_history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure history coverage within each response's bounds and count the areas left without a forecast."""
    workspace = Workspace(spark, folder)
    history_by_grain = read_history(workspace.history_store(*GRAINS))
    return evaluation.history_coverage(
        workspace.points(), history_by_grain[CITY], history_by_grain[AREA]
    )


def forecast_consistent_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Score archived forecasts using the history's binning rules and show where the match changes."""
    return evaluation.consistent_bin_forecast(
        *Workspace(spark, folder).points_and_history(CITY)
    )


def forecast_match_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each area's forecasts rely on inexact matches or small samples."""
    workspace = Workspace(spark, folder)
    return evaluation.match_quality(workspace.points(), workspace.history(AREA))


def forecast_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in each hour's predicted citywide rides between consecutive refreshes."""
    return evaluation.forecast_revisions(
        *Workspace(spark, folder).points_and_history(CITY)
    )


def city_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest archived forecasts using prior history and return the citywide error by lead time."""
    workspace = Workspace(spark, folder)
    return evaluation.city_backtest(
        workspace.points(), workspace.hours(CITY), workspace.reports()
    )


def area_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest archived forecasts using prior history and return the error per area."""
    workspace = Workspace(spark, folder)
    return evaluation.area_backtest(
        workspace.points(), workspace.hours(AREA), workspace.reports()
    )


def best_areas_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compare actual income in the five recommended areas with income across all areas."""
    workspace = Workspace(spark, folder)
    return evaluation.advice_backtest(
        workspace.points(), workspace.hours(AREA), workspace.reports()
    )


def area_history_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weather-bucket ride predictions per area with a weekday-and-hour baseline."""
    return evaluation.bucket_backtest(Workspace(spark, folder).area_facts())


def history_walk_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Return the walk-forward bucket prediction and the actual values for each area and hour."""
    return evaluation.walk_forward(Workspace(spark, folder).area_facts())


def weather_forecast_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the weather service's temperature bin and rain accuracy by lead time."""
    workspace = Workspace(spark, folder)
    return evaluation.weather_skill(workspace.points(), workspace.reports())


def learned_temperature_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear correction from forecast temperature to observed station temperature per lead time."""
    workspace = Workspace(spark, folder)
    return models.fit_temperature_corrections(workspace.points(), workspace.reports())


def learned_area_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted, actual and baseline hourly rides per area for a held-out year."""
    workspace = Workspace(spark, folder)
    return models.predict_demand(workspace.hours(AREA), workspace.reports())


def learned_similarity_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Learn similarity weights for hour, weekday, temperature and rain from backtests."""
    return similarity.learn_weights(
        similarity.compute_period_sums(Workspace(spark, folder).area_id_facts())
    )
