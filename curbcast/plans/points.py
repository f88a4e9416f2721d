"""Convert weather responses to forecast points, with one binned row per forecast time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    desc,
    hour,
    transform,
)

from curbcast.functions.bins import FORECAST_BINS, HISTORY_BINS, Binning, similarity_key
from curbcast.functions.clock import (
    floor_hour,
    from_epoch_seconds,
    hours_between,
    iso_weekday,
)
from curbcast.sources.responses import (
    STATUS_OK,
    unvalidated_issue_time,
    decode_responses,
)

# A response's range of weekdays and temperature bins. It is only matched to history within these limits.
LIMIT_COLUMNS = ("day_min", "day_max", "trnd_min", "trnd_max")

_SHORTLIST_SIZE = 16


@dataclass(frozen=True)
class PointRules:
    """A response's weather binning and the factor converting its precipitation to inches (1 / 25.4 for mm)."""

    binning: Binning = FORECAST_BINS
    precip_scale: float = 1.0


DEFAULT_POINT_RULES = PointRules()
HISTORY_BIN_POINT_RULES = PointRules(HISTORY_BINS)


def get_response_statuses(
    decoded: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return each decoded response's status and, if it is valid, its UTC issue time and point count."""
    issued_at = from_epoch_seconds("issued").alias("issued_at")
    return decoded.select(
        "payload_id",
        "status",
        issued_at,
        array_size("points").alias("points"),
        *extra_columns,
    )


def rebin(points: DataFrame, binning: Binning) -> DataFrame:
    """Apply `binning` to the points and recompute their temperature limits and similarity key."""
    limits = {
        "trnd_min": binning.temperature(col("coldest")),
        "trnd_max": binning.temperature(col("warmest")),
    }
    return points.withColumns(binning.columns() | limits).withColumn(
        "crit", similarity_key()
    )


def _explode_points(decoded: DataFrame, rules: PointRules) -> DataFrame:
    """Explode responses into points. Order and limits are computed with array functions to avoid a shuffle."""
    offset = col("utc_offset")
    days = transform(
        "points.dt", lambda dt: iso_weekday(from_epoch_seconds(dt + offset))
    )
    responses = decoded.select(
        "payload_id",
        "utc_offset",
        "points",
        from_epoch_seconds("issued").alias("issued_at"),
        floor_hour(from_epoch_seconds(col("issued") + offset)).alias("issued_hour"),
        array_min(days).alias("day_min"),
        array_max(days).alias("day_max"),
        array_min("points.tdry").alias("coldest"),
        array_max("points.tdry").alias("warmest"),
    )
    points = (
        responses.selectExpr("*", "posexplode(sort_array(points)) AS (step, point)")
        .selectExpr(
            "*", "point.tdry", f"point.precip * {rules.precip_scale}D AS precip"
        )
        .withColumn("time", from_epoch_seconds(col("point.dt") + offset))
        .drop("utc_offset", "points", "point")
        .withColumns(
            {
                "target_hour": floor_hour("time"),
                "day": iso_weekday("time"),
                "hour": hour("time"),
            }
        )
        .withColumn(
            "lead_hours",
            hours_between(col("issued_hour"), col("target_hour")).cast("int"),
        )
    )
    return rebin(points, rules.binning)


def extract_forecast_points(
    responses: DataFrame, rules: PointRules = DEFAULT_POINT_RULES
) -> DataFrame:
    """Return one row per point of every valid response. Also supports streaming DataFrames.

    `step` is the zero-based index within a response by local `time`; `target_hour` is `time` truncated to the hour.
    Each point has its weather, bucket and similarity key `crit`, plus its response's `LIMIT_COLUMNS`, UTC issue
    time `issued_at` and local issue hour `issued_hour`. `lead_hours` is measured from `issued_hour`.
    """
    return _explode_points(decode_responses(responses), rules)


def newest_points(
    responses: DataFrame, rules: PointRules = DEFAULT_POINT_RULES
) -> DataFrame:
    """Return the points of the most recently issued valid response, breaking ties by highest `payload_id`.

    Responses are ranked by unvalidated issue time and only the top few are decoded, falling back to all responses
    if none of those is valid. The selected response's few dozen points come from a single row and are returned
    as a local DataFrame, so downstream actions do not repeat the search.
    """
    with_issue_time = responses.select(
        "payload_id", "body", unvalidated_issue_time().alias("claimed")
    )
    shortlist = with_issue_time.orderBy(desc("claimed"), desc("payload_id")).limit(
        _SHORTLIST_SIZE
    )
    for candidates in (shortlist, responses):
        valid_responses = decode_responses(candidates).filter(
            col("status") == STATUS_OK
        )
        points = _explode_points(
            valid_responses.orderBy(desc("issued"), desc("payload_id")).limit(1), rules
        )
        if arrow_table := points.toArrow():
            break
    return responses.sparkSession.createDataFrame(arrow_table, points.schema)
