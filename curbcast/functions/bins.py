"""Weather bins and the scalar similarity key derived from them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, ceil, col, expr, when

LIGHT_RAIN_INCHES = 0.2

# Each hour of the day spans a range of this width in the similarity key.
KEY_HOUR_WEIGHT = 10000
KEY_WEEKDAY_WEIGHT = 1000


def temperature_half_up(tdry: Column) -> Column:
    """Round to the nearest 10 degrees Fahrenheit, with ties away from zero: 45 becomes 50."""
    return F.round(tdry.cast("double"), -1)


def temperature_half_even(tdry: Column) -> Column:
    """Round to the nearest 10 degrees Fahrenheit, with ties to even: 45 becomes 40."""
    return bround(tdry.cast("double"), -1)


def rain_class(precip: Column) -> Column:
    """Classify precipitation as 0 (dry), 0.2 (light rain) or 1 (anything else, including negative readings).

    The comparison uses double precision, so 0.2 stored as a 32-bit float is just above the threshold.
    """
    is_light_rain = (precip > 0) & (precip <= LIGHT_RAIN_INCHES)
    return when(precip == 0, 0.0).when(is_light_rain, LIGHT_RAIN_INCHES).otherwise(1.0)


def rain_in_fifths(precip: Column) -> Column:
    """Round precipitation up to a multiple of 0.2 inches, with no upper bound."""
    return ceil(precip * 5) / 5


@dataclass(frozen=True)
class Binning:
    """A strategy for binning `tdry` and `precip` into `trnd` and `prnd`."""

    temperature: Callable[[Column], Column]
    rain: Callable[[Column], Column]

    def columns(self) -> dict[str, Column]:
        """Return both bin expressions as a mapping for `withColumns`."""
        return {"trnd": self.temperature(col("tdry")), "prnd": self.rain(col("precip"))}


HISTORY_BINS = Binning(temperature_half_up, rain_class)
FORECAST_BINS = Binning(temperature_half_even, rain_in_fifths)


def similarity_key() -> Column:
    """Return a scalar key that orders buckets by wet or dry, then hour, weekday, temperature and rain.

    The least significant bits break ties between neighbours, so the order of the floating-point additions matters.
    """
    magnitude_sql = (
        f"hour * {KEY_HOUR_WEIGHT} + day * {KEY_WEEKDAY_WEIGHT} + trnd + prnd / 10"
    )
    return expr(f"({magnitude_sql}) * if(prnd > 0, -1, 1)")
