"""Sync the stored trip and weather tables with new downloads.

The source publishes one file per year and issues corrections by republishing it, so both tables are
partitioned by `file_year`. A download either overwrites its year partitions or is upserted by trip id.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, expr, lit, row_number, xxhash64

from curbcast.session import TRIP_FILE_SETTINGS, fallback_settings, run_concurrently
from curbcast.sources.scratch import (
    broadcast_if_small,
    is_broadcastable,
    materialize_lookup,
    materialize,
)
from curbcast.sources.table_set import TableSet, collect_partition_names

TRIPS = "trips"
WEATHER = "weather"
UNIQUE_TRIPS = "unique_trips"

# Deduplication keeps the first row per trip id, ordered by these columns descending with nulls last.
_DEDUP_ORDER_COLUMNS = ("trip_tot", "fare", "tip", "start_str", "comm_pick")


def replace_years(downloads: Mapping[str, DataFrame], store: TableSet) -> None:
    """Overwrite the year partitions present in each table's download. Other partitions are left untouched."""
    with store.update() as update:
        writes = [
            partial(update.replace_partitions, *download, col("file_year"))
            for download in downloads.items()
        ]
        run_concurrently(store.spark, *writes)


def _select_top_row_per_id(trips: DataFrame) -> DataFrame:
    """Return the top-ranked row per id. Spark applies the limit per task before the shuffle, so skewed ids are cheap."""
    tiebreakers = [
        column
        for column in trips.columns
        if column not in ("id", *_DEDUP_ORDER_COLUMNS)
    ]
    window = Window.partitionBy("id").orderBy(
        *[desc(column) for column in (*_DEDUP_ORDER_COLUMNS, *tiebreakers)]
    )
    return (
        trips.withColumn("_place", row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Return the top-ranked row per trip id, breaking ties on the remaining columns for determinism.

    Rows with a unique id hash cannot be duplicates and skip the shuffle. The rest are ranked within their
    exact id. If there are too many duplicate hashes to broadcast, all rows are ranked.
    """
    hashed = trips.withColumn("_hash", xxhash64("id"))
    dup_hashes = materialize(
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash"),
        "shared-ids",
    )
    if not is_broadcastable(dup_hashes):
        return _select_top_row_per_id(trips)
    unique, candidates = (
        hashed.join(broadcast(dup_hashes), "_hash", how).drop("_hash")
        for how in ("anti", "semi")
    )
    return unique.unionByName(_select_top_row_per_id(candidates))


def exclude_ids(trips: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the trips whose id is not in `ids`. Both inputs should be materialized.

    A partial download excludes few ids, and a full download retains few. Full rows are joined to whichever id
    set is likely smaller, and are shuffled only if that set is still too large to broadcast.
    """
    if 2 * ids.count() < trips.count():
        return trips.join(broadcast_if_small(ids), "id", "anti")
    retained_ids = (
        trips.select("id").join(ids.hint("merge"), "id", "anti").toDF("_staying")
    )
    return trips.join(
        materialize_lookup(retained_ids, "staying-ids"), expr("id <=> _staying"), "semi"
    )


def merge_trips(download: DataFrame, store: TableSet) -> DataFrame:
    """Upsert a download into `unique_trips` by id, and return the stored table with an `action` column.

    The `action` is `inserted`, `replaced` or `kept`. No trip is lost, and only year partitions that gain or lose
    a row are rewritten. The first download creates the table.

    Changes are detected from ids alone. This reads the download several times, so it should be materialized.
    """
    year = col("file_year")
    with fallback_settings(store.spark, TRIP_FILE_SETTINGS):
        incoming = deduplicate_trips(download)
        if UNIQUE_TRIPS not in store.snapshot():
            replace_years({UNIQUE_TRIPS: incoming}, store)
            return store.read(UNIQUE_TRIPS).withColumn("action", lit("inserted"))

        with store.update() as update:
            # Force a sort-merge join: ids are half of a trip file, far more than Spark estimates for a broadcast.
            old_years = (
                update.read(UNIQUE_TRIPS)
                .selectExpr("id", "file_year AS old_year")
                .hint("merge")
            )
            changes = materialize(
                incoming.select("id", year).join(old_years, "id", "left"), "download"
            )
            years = collect_partition_names(
                changes.selectExpr("explode(array(file_year, old_year)) AS file_year"),
                year,
            )
            retained = exclude_ids(
                update.read(UNIQUE_TRIPS, years), changes.select("id")
            )
            update.replace_partitions(
                UNIQUE_TRIPS, retained.unionByName(incoming), year, covering=years
            )

    snapshot = store.snapshot()
    actions = changes.selectExpr(
        "id", "if(old_year IS NULL, 'inserted', 'replaced') AS action"
    ).hint("merge")
    rewritten = snapshot.read(UNIQUE_TRIPS, years).join(actions, "id", "left")
    unchanged = snapshot.read(
        UNIQUE_TRIPS, set(snapshot.partitions(UNIQUE_TRIPS)) - set(years)
    )
    return rewritten.unionByName(unchanged, allowMissingColumns=True).fillna(
        {"action": "kept"}
    )
