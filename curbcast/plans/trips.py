"""Clean raw trips into rides: filter outliers, parse the start time, and derive revenue and rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from curbcast.functions.parsing import prevent_inlining, parse_us_hour, parse_us_time
from curbcast.model import DEFAULT_RULES, RateRule, Rules

RIDE_COLUMNS = ("id", "taxi", "comm_pick", "startrnd", "total", "permile", "permin")


def filter_outliers(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep trips whose billed total is non-null and below the outlier threshold, even if zero or negative."""
    return trips.filter(col("trip_tot") < rules.max_total)


def with_start_time(trips: DataFrame) -> DataFrame:
    """Add `start_time` and its hour `startrnd`. Both are null if `start_str` cannot be parsed."""
    with_start_hour = trips.withColumn(
        "startrnd", prevent_inlining(parse_us_hour("start_str"))
    )
    return with_start_hour.withColumn(
        "start_time", parse_us_time("start_str", hour="startrnd")
    )


def _default_and_cap_rate(rate_column: str, rule: RateRule) -> Column:
    return expr(
        f"if({rate_column} IS NULL, {rule.default}D, least({rate_column}, {rule.cap}D))"
    )


def with_rates(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the cab's revenue `total` and the dollar rates `permile` and `permin`.

    Null amounts are treated as 0. Tolls are pass-through costs and excluded from revenue. Amounts are summed in
    their source type (32-bit), and all later arithmetic is 64-bit. `raw_permile` and `raw_permin` are the
    uncapped rates, and are null if the ride is too short to compute a rate.
    """
    return (
        trips.fillna(0, subset=["fare", "tip", "extra", "dur", "dist"])
        .selectExpr("*", "double(fare + tip + extra) AS total")
        .selectExpr(
            "*",
            f"if(dist > {rules.per_mile.guard}D, total / dist, NULL) AS raw_permile",
            f"if(dur > {rules.per_minute.guard}D, total / (dur / 60D), NULL) AS raw_permin",
        )
        .withColumns(
            {
                "permile": _default_and_cap_rate("raw_permile", rules.per_mile),
                "permin": _default_and_cap_rate("raw_permin", rules.per_minute),
            }
        )
    )


def clean_rides(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter outliers and add all derived columns, keeping source columns and duplicate rows."""
    return with_rates(with_start_time(filter_outliers(trips, rules)), rules)
