"""Streaming queries over trips. Trips arrive weeks late, so no query uses a watermark or drops late rides."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    greatest,
    least,
    lit,
    pmod,
    to_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from curbcast.functions.clock import (
    MIN_EPOCH_SECONDS,
    MAX_EPOCH_SECONDS,
    epoch_seconds,
    from_epoch_seconds,
)
from curbcast.model import AREA, BUCKET, DEFAULT_RULES, Rules
from curbcast.plans.fleet import (
    SHIFT_GAP_SECONDS,
    summarize_shifts,
    merge_into_shifts,
    build_ride_intervals,
    to_shift_intervals,
)
from curbcast.plans.hourly import aggregate_cab_hours
from curbcast.plans.trips import RIDE_COLUMNS, clean_rides
from curbcast.plans.weather import bin_reports, count_reports
from curbcast.session import TRIP_FILE_SETTINGS, fallback_settings
from curbcast.sources.scratch import short_lived_tables
from curbcast.sources.table_set import TableSet, Update, collect_partition_names
from curbcast.streaming.distinct import deduplicate_stream
from curbcast.streaming.sinks import append_rows, merge_batches
from curbcast.streaming.totals import REPORT_COUNTS, add_to_area_hours, add_to_history

SHIFTS = "shifts"
CAB_BUCKETS = 2


def clean_rides_with_file_path(
    trips: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Clean typed CSV rows and return each ride with its source file path."""
    return clean_rides(trips, rules).select("file_path", *RIDE_COLUMNS)


def ingest_rides(
    trips: DataFrame,
    root: str,
    interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append cleaned rides from a `CsvFolder.stream` to a table, ingesting each file once."""
    return append_rows(clean_rides_with_file_path(trips, rules), root, interval)


def deduplicate_trips(
    trips: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate a stream of trip rows and append them to a table."""
    with fallback_settings(trips.sparkSession, TRIP_FILE_SETTINGS):
        return append_rows(deduplicate_stream(trips, order_by=["taxi"]), root, interval)


def select_rides_with_start(
    trips: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return rides with a valid start time, keeping only the columns needed for hourly metrics.

    Columns are pruned here because a micro-batch reads every column of its stream.
    """
    return (
        clean_rides(trips, rules)
        .filter("startrnd IS NOT NULL")
        .select(*RIDE_COLUMNS)
        .drop("id")
    )


def _aggregate_area_cab_hours(rides: DataFrame) -> DataFrame:
    return aggregate_cab_hours(rides, AREA.keys)


def maintain_area_hours(
    trips: DataFrame,
    store: TableSet,
    interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Incrementally update the hourly metrics in `area_hours`, rewriting only the affected date partitions."""
    return merge_batches(
        select_rides_with_start(trips, rules),
        store,
        _aggregate_area_cab_hours,
        add_to_area_hours,
        interval,
    )


def maintain_area_history(
    trips: DataFrame,
    observations: DataFrame,
    store: TableSet,
    interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Incrementally update `areahistory` and `cityhistory` to match a full rebuild over the trips seen so far.

    `observations` is a static table, stored with the first batch. Use `service.serve` to also ingest new reports.
    """
    report_counts = count_reports(
        bin_reports(observations, rules), BUCKET
    ).withColumnRenamed("timernd", "startrnd")

    def merge_batch(update: Update, tallies: DataFrame) -> None:
        add_to_history(
            update,
            tallies,
            report_counts.limit(0) if REPORT_COUNTS in update else report_counts,
        )

    return merge_batches(
        select_rides_with_start(trips, rules),
        store,
        _aggregate_area_cab_hours,
        merge_batch,
        interval,
    )


def _shift_partition(epoch_col: Column, cab_buckets: int) -> Column:
    """Build a partition name from the cab's hash bucket and epoch seconds. Within a bucket, names sort by date."""
    date = to_date(
        from_epoch_seconds(
            least(greatest(epoch_col, lit(MIN_EPOCH_SECONDS)), lit(MAX_EPOCH_SECONDS))
        )
    )
    return concat_ws("_", pmod(xxhash64("taxi"), lit(cab_buckets)), date)


def _read_candidate_shifts(update: Update, new_shifts: DataFrame) -> DataFrame:
    """Read the stored shifts that could merge with the same cab's new rides, pruning all other partitions."""
    num_buckets = update.notes["cab_buckets"]
    partitions = update.partitions(SHIFTS)
    partition_ranges = new_shifts.groupBy(
        _shift_partition(col("begins"), num_buckets)
    ).agg(
        F.min(
            _shift_partition(
                col("begins") - SHIFT_GAP_SECONDS - update.notes["longest_shift"],
                num_buckets,
            )
        ),
        F.max(_shift_partition(col("ends") + SHIFT_GAP_SECONDS, num_buckets)),
    )
    candidate_partitions: set[str] = set()
    for _, first, last in partition_ranges.collect():
        candidate_partitions.update(
            partitions[bisect_left(partitions, first) : bisect_right(partitions, last)]
        )
    time_bounds = new_shifts.groupBy("taxi").agg(
        F.min("begins").alias("earliest"), F.max("ends").alias("latest")
    )
    return (
        to_shift_intervals(update.read(SHIFTS, candidate_partitions))
        .join(time_bounds, "taxi")
        .filter(
            f"ends + {SHIFT_GAP_SECONDS} >= earliest AND begins <= latest + {SHIFT_GAP_SECONDS}"
        )
        .drop("earliest", "latest")
    )


def maintain_shifts(
    trips: DataFrame,
    store: TableSet,
    interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
    cab_buckets: int = CAB_BUCKETS,
) -> StreamingQuery:
    """Incrementally update the `shifts` table. A late ride can extend a stored shift or merge two into one.

    Shifts merge the same way as rides, so the table is the only state needed. It is partitioned by cab hash bucket
    and shift start date. A batch merges only nearby shifts of the cabs it contains, and rewrites only their
    partitions. Increase `cab_buckets` for a large fleet; an existing table keeps its original bucket count.
    """

    def merge_batch(update: Update, new_shifts: DataFrame) -> None:
        num_buckets = update.notes.setdefault("cab_buckets", cab_buckets)
        with short_lived_tables(update.spark, "shifts") as materialize:
            merged = shifts_to_write = new_shifts
            affected_partitions: list[str] = []
            if SHIFTS in update:
                candidates = materialize(_read_candidate_shifts(update, new_shifts))
                merged = materialize(
                    merge_into_shifts(candidates.unionByName(new_shifts))
                )
                affected_partitions = collect_partition_names(
                    candidates.unionByName(merged),
                    _shift_partition(col("begins"), num_buckets),
                )
                unchanged = to_shift_intervals(
                    update.read(SHIFTS, affected_partitions)
                ).join(candidates, ["taxi", "begins"], "anti")
                shifts_to_write = unchanged.unionByName(merged)
            (max_duration,) = merged.selectExpr("max(ends - begins)").first()
            update.notes["longest_shift"] = max(
                update.notes.get("longest_shift", 0), max_duration or 0
            )
            partition = _shift_partition(epoch_seconds("shift_start"), num_buckets)
            update.replace_partitions(
                SHIFTS,
                summarize_shifts(shifts_to_write),
                partition,
                covering=affected_partitions,
                compact=True,
            )

    return merge_batches(
        build_ride_intervals(clean_rides(trips, rules)),
        store,
        merge_into_shifts,
        merge_batch,
        interval,
    )
