"""Precompute the dashboard's tables, so it only has to read and render them."""

from __future__ import annotations

from curbcast.jobs.forecast import read_forecasts
from curbcast.model import AREA, CITY
from curbcast.plans.dashboard import city_series, map_frames, time_options
from curbcast.sources.table_set import TableSet

CITY_SERIES = "city_series"
TIME_OPTIONS = "time_options"
MAP_FRAMES = "map_frames"


def prepare_dashboard(forecast_store: TableSet, dashboard_store: TableSet) -> None:
    """Atomically overwrite the three dashboard tables from one forecast snapshot. `step` is their sort key."""
    forecasts = read_forecasts(forecast_store)
    dashboard_store.replace(
        {
            CITY_SERIES: city_series(forecasts[CITY]),
            TIME_OPTIONS: time_options(forecasts[CITY]),
            MAP_FRAMES: map_frames(forecasts[AREA]),
        }
    )
