"""Incremental aggregates for hourly metrics and history, so that the cost of a batch scales with its size.

Distinct cab counts are not additive across batches. Aggregates per hour, area and cab are therefore partitioned
by date, and a batch reads and rewrites only its own dates. History is stored as sums per bucket: the previous
contribution of the batch's hours is subtracted, and their updated contribution is added.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from curbcast.functions.aggregates import sum_columns
from curbcast.functions.clock import month_start
from curbcast.model import AREA, AREA_HOURS, BUCKET, CAB_HOURS, GRAINS, HOURLY_SOURCE
from curbcast.operators.combine import union_tables
from curbcast.plans.history import AREA_BUCKET
from curbcast.plans.hourly import (
    RIDE_TOTALS,
    rollup_metrics_by_grain,
    metrics_from_cab_hours,
)
from curbcast.sources.scratch import short_lived_tables
from curbcast.sources.table_set import Update, collect_partition_names

REPORT_COUNTS = "report_counts"
BUCKET_SUMS = "bucket_sums"

# Each hour's contribution to its bucket, weighted by `reports`. A null metric has zero weight.
_CONTRIBUTIONS = {
    **{
        f"{measure}_total": f"{metric} * reports"
        for measure, metric in HOURLY_SOURCE.items()
    },
    **{
        f"{measure}_weight": f"if({metric} IS NULL, 0, reports)"
        for measure, metric in HOURLY_SOURCE.items()
    },
}
_MEAN_EXPRS = [
    f"try_divide({measure}_total, {measure}_weight) AS {measure}"
    for measure in HOURLY_SOURCE
]


def _start_date() -> Column:
    return to_date("startrnd")


def _upsert_increments(
    update: Update,
    table: str,
    increments: DataFrame,
    sum_cols: Collection[str],
    partition: Column,
) -> list[str]:
    """Upsert materialized `increments`, summing `sum_cols` by all other columns. Return the rewritten partitions."""
    affected_partitions = collect_partition_names(increments, partition)
    if table in update:
        keys = [column for column in increments.columns if column not in sum_cols]
        increments = (
            update.read(table, affected_partitions)
            .unionByName(increments)
            .groupBy(*keys)
            .agg(*sum_columns(sum_cols))
        )
    update.replace_partitions(table, increments, partition, compact=True)
    return affected_partitions


def add_to_area_hours(update: Update, tallies: DataFrame) -> None:
    """Merge the materialized `aggregate_cab_hours` output for new rides into `area_hours`."""
    dates = _upsert_increments(update, CAB_HOURS, tallies, RIDE_TOTALS, _start_date())
    metrics = metrics_from_cab_hours(update.read(CAB_HOURS, dates), AREA)
    update.replace_partitions(AREA_HOURS, metrics, _start_date(), compact=True)


def add_to_history(
    update: Update, tallies: DataFrame, report_counts: DataFrame
) -> None:
    """Merge new rides and weather reports into both history tables.

    `tallies` is materialized `aggregate_cab_hours` output. `report_counts` is grouped by `startrnd` and bucket.
    """
    with short_lived_tables(update.spark, "history-changes") as materialize:
        hours = materialize(
            tallies.select("startrnd")
            .union(report_counts.select("startrnd"))
            .distinct()
        )
        dates = collect_partition_names(hours, _start_date())
        months = collect_partition_names(hours, month_start("startrnd"))

        def read_signed_facts(sign: int) -> DataFrame:
            metrics = rollup_metrics_by_grain(
                update.read(CAB_HOURS, dates).join(hours, "startrnd", "semi")
            )
            weather = update.read(REPORT_COUNTS, months).withColumn(
                "reports", col("reports") * sign
            )
            all_metrics = union_tables(
                {grain.name: df for grain, df in metrics.items()}, "grain"
            )
            return all_metrics.join(weather, "startrnd")

        retractions = read_signed_facts(-1) if CAB_HOURS in update else None
        _upsert_increments(update, CAB_HOURS, tallies, RIDE_TOTALS, _start_date())
        _upsert_increments(
            update, REPORT_COUNTS, report_counts, ["reports"], month_start("startrnd")
        )
        changes = (
            read_signed_facts(1)
            if retractions is None
            else read_signed_facts(1).unionByName(retractions)
        )
        contributions = [
            F.expr(f"sum({expr}) AS {name}") for name, expr in _CONTRIBUTIONS.items()
        ]
        changes = materialize(
            changes.groupBy("grain", *AREA_BUCKET).agg(*contributions)
        )
        days = _upsert_increments(
            update, BUCKET_SUMS, changes, _CONTRIBUTIONS, col("day")
        )

    for grain in GRAINS:
        buckets = update.read(BUCKET_SUMS, days).filter(col("grain") == grain.name)
        history = buckets.selectExpr(
            *BUCKET, *grain.keys, *_MEAN_EXPRS, "rides_weight AS avged_over"
        )
        update.replace_partitions(grain.history_table, history, col("day"))
