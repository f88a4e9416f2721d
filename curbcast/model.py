"""The data model shared by all jobs: cleaning rules, bucket keys, measures and grains."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime


@dataclass(frozen=True)
class RateRule:
    """Limits on a ride's rate: capped at `cap` if its denominator exceeds `guard`, otherwise set to `default`."""

    guard: float
    cap: float
    default: float


@dataclass(frozen=True)
class Rules:
    """Cleaning rules for filtering trips and weather reports and for capping ride rates."""

    max_total: float = 500.0
    per_mile: RateRule = RateRule(
        guard=0.2, cap=20.0, default=4.0
    )  # the guard is in miles
    per_minute: RateRule = RateRule(
        guard=1.0, cap=5.0, default=1.0
    )  # the guard is in seconds
    station: str = "72534014819"
    report: str = "FM-15"  # the routine hourly report


@dataclass(frozen=True)
class Grain:
    """An aggregation level: its grouping keys in addition to the hour or bucket, and its output tables."""

    name: str
    keys: tuple[str, ...]
    history_table: str
    forecast_table: str


DEFAULT_RULES = Rules()

AREA = Grain("area", ("comm_pick",), "areahistory", "area_forecast")
CITY = Grain("city", (), "cityhistory", "city_forecast")
GRAINS = (AREA, CITY)

# Table names for jobs that persist the hourly metrics and the underlying aggregates per hour, area and cab.
AREA_HOURS = "area_hours"
CITY_HOURS = "city_hours"
CAB_HOURS = "cab_hours"

# Bucket key for grouping similar hours: temperature bin, rain class, weekday and hour of day.
BUCKET = ("trnd", "prnd", "day", "hour")

# Maps each history measure to the hourly metric that it averages.
HOURLY_SOURCE = {
    "taxis": "taxis",
    "d_hr_cab": "d_hr_cab",
    "d_mile": "avg_permile",
    "d_min": "avg_permin",
    "rides": "rides",
    "d_ride": "avg_perride",
}
MEASURES = (*HOURLY_SOURCE, "avged_over")

# Train/test cutoff: backtests and models train on the hours before this time and are evaluated on the rest.
HOLDOUT_START = datetime(2020, 1, 1)
