"""End-to-end streaming query that builds history and forecasts from trips, weather reports and weather responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from curbcast.jobs.forecast import build_forecast_tables
from curbcast.model import AREA, BUCKET, DEFAULT_RULES, Rules
from curbcast.operators.combine import union_tables
from curbcast.plans.hourly import RIDE_TOTALS, ride_total_aggregates
from curbcast.plans.points import DEFAULT_POINT_RULES, PointRules, newest_points
from curbcast.plans.weather import bin_reports
from curbcast.sources.table_set import TableSet, Update
from curbcast.streaming.forecasts import REFRESH_INTERVAL
from curbcast.streaming.sinks import merge_batches
from curbcast.streaming.totals import add_to_history
from curbcast.streaming.trips import select_rides_with_start

LATEST_RESPONSE = "newest_response"


def _aggregate_batch(batch: DataFrame) -> DataFrame:
    """Aggregate all three record types together, so each source is read once. `rides` is the row count for any type."""
    return batch.groupBy(
        "kind", "startrnd", *AREA.keys, "taxi", *BUCKET, "payload_id", "body"
    ).agg(*ride_total_aggregates())


def _publish_forecasts(
    update: Update, responses: DataFrame, point_rules: PointRules
) -> None:
    """Score the latest valid response, from this or an earlier batch, against the history in the pending update."""
    if LATEST_RESPONSE in update:
        responses = responses.unionByName(update.read(LATEST_RESPONSE))
    points = newest_points(responses, point_rules)
    if first_point := points.first():
        latest_response = responses.filter(
            col("payload_id") == first_point.payload_id
        ).distinct()
        update.replace(
            {LATEST_RESPONSE: latest_response, **build_forecast_tables(points, update)}
        )


def serve(
    trips: DataFrame,
    observations: DataFrame,
    responses: DataFrame,
    store: TableSet,
    interval: str | None = REFRESH_INTERVAL,
    rules: Rules = DEFAULT_RULES,
    point_rules: PointRules = DEFAULT_POINT_RULES,
) -> StreamingQuery:
    """Maintain both history tables and both forecast tables in `store` from the three input streams.

    A ride and its hour's report may arrive in either order. All four tables are committed atomically, so the
    forecasts are always consistent with the history, and a stale or invalid response never replaces a newer one.
    """
    reports = (
        bin_reports(observations, rules)
        .filter("date IS NOT NULL")
        .selectExpr("timernd AS startrnd", *BUCKET)
    )
    streams_by_kind = {
        "ride": select_rides_with_start(trips, rules),
        "report": reports,
        "response": responses.select("payload_id", "body"),
    }

    def update_tables(update: Update, batch: DataFrame) -> None:
        ride_totals = batch.filter("kind = 'ride'").select(
            "startrnd", *AREA.keys, "taxi", *RIDE_TOTALS
        )
        report_counts = batch.filter("kind = 'report'").selectExpr(
            "startrnd", *BUCKET, "rides AS reports"
        )
        add_to_history(update, ride_totals, report_counts)
        _publish_forecasts(
            update,
            batch.filter("kind = 'response'").select("payload_id", "body"),
            point_rules,
        )

    return merge_batches(
        union_tables(streams_by_kind, "kind"),
        store,
        _aggregate_batch,
        update_tables,
        interval,
    )
