"""Streaming jobs over weather responses. Results are independent of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, negative, struct
from pyspark.sql.streaming import StreamingQuery

from curbcast.functions.clock import month_start
from curbcast.jobs.forecast import publish_points
from curbcast.model import DEFAULT_RULES, Rules
from curbcast.plans.forecast import match_city
from curbcast.plans.points import (
    DEFAULT_POINT_RULES,
    PointRules,
    extract_forecast_points,
    newest_points,
)
from curbcast.plans.weather import bin_reports
from curbcast.sources.table_set import TableSet, Update, collect_partition_names
from curbcast.streaming.sinks import append_rows, merge_batches, start

LATEST_PREDICTIONS = "latest_predictions"
REFRESH_INTERVAL = "15 minutes"


def refresh_forecasts(
    responses: DataFrame,
    history_store: TableSet,
    forecast_store: TableSet,
    interval: str | None = REFRESH_INTERVAL,
    point_rules: PointRules = DEFAULT_POINT_RULES,
) -> StreamingQuery:
    """Publish forecasts from each micro-batch's latest valid response if it is newer than the published one.

    The history is reloaded on every refresh. The published response is tracked alongside the forecast
    itself, so a replayed batch or a lost checkpoint can't revert to an older one.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        publish_points(
            newest_points(batch, point_rules),
            history_store,
            forecast_store,
            only_if_newer=True,
        )

    return start(
        responses.writeStream.foreachBatch(process_batch), forecast_store.root, interval
    )


def maintain_latest_predictions(
    responses: DataFrame,
    city_history: DataFrame,
    store: TableSet,
    interval: str | None = None,
    point_rules: PointRules = DEFAULT_POINT_RULES,
) -> StreamingQuery:
    """Upsert each hour's city prediction into `latest_predictions`, using the latest response covering that hour."""
    value_columns = [
        "payload_id",
        "step",
        "issued_at",
        "tdry",
        "precip",
        "rides",
        "d_hr_cab",
    ]

    def select_latest_per_hour(df: DataFrame) -> DataFrame:
        precedence = struct("issued_at", "payload_id", negative("step"))
        return (
            df.groupBy("target_hour")
            .agg(max_by(struct("*"), precedence).alias("row"))
            .select("row.*")
        )

    def upsert_predictions(update: Update, points: DataFrame) -> None:
        month = month_start("target_hour")
        predictions = match_city(points, city_history).select(
            "target_hour", *value_columns
        )
        if LATEST_PREDICTIONS in update:
            existing = update.read(
                LATEST_PREDICTIONS, collect_partition_names(points, month)
            )
            predictions = select_latest_per_hour(existing.unionByName(predictions))
        update.replace_partitions(LATEST_PREDICTIONS, predictions, month, compact=True)

    return merge_batches(
        extract_forecast_points(responses, point_rules),
        store,
        select_latest_per_hour,
        upsert_predictions,
        interval,
    )


def join_with_observations(
    responses: DataFrame,
    observations: DataFrame,
    root: str,
    interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
    point_rules: PointRules = DEFAULT_POINT_RULES,
    num_salts: int = 4,
) -> StreamingQuery:
    """Join forecast points to weather reports by hour and append the matches, regardless of arrival order.

    Adaptive query execution can't handle skew in a stream-stream join, so the join key is salted: each hour's
    points are spread over `num_salts` keys, and the much smaller reports side is replicated to all of them.
    """
    points = extract_forecast_points(responses, point_rules).selectExpr(
        "target_hour",
        f"pmod(hash(payload_id, step), {num_salts}) AS salt",
        "payload_id",
        "step",
        "lead_hours",
        "tdry AS forecast_tdry",
        "precip AS forecast_precip",
    )
    reports = bin_reports(observations, rules).selectExpr(
        "timernd AS target_hour",
        f"explode(sequence(0, {num_salts - 1})) AS salt",
        "date",
        "tdry AS observed_tdry",
        "precip AS observed_precip",
    )
    return append_rows(
        points.join(reports, ["target_hour", "salt"]).drop("target_hour", "salt"),
        root,
        interval,
    )
