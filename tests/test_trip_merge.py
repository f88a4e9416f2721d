"""Tests that merging downloads shuffles ids rather than full rows, with the same result for any join strategy."""

from __future__ import annotations

import pytest

from curbcast.jobs import reloads
from curbcast.sources import scratch
from tests.compare import assert_same_rows
from tests.samples import make_df, make_trip, collect_sorted_tuples, make_wide_trips
from tests.shuffles import measure_shuffle_bytes
from tests.stops import stopped_before_commit


def test_merge_avoids_shuffling_full_rows_when_download_ids_are_unique(
    spark, new_store
):
    store, trip_count = new_store(), 20_000
    initial_trips = make_wide_trips(trip_count)
    updated_trips = make_wide_trips(trip_count, fare=11)[100:]
    for download_df in (
        make_df(spark, "trips", rows) for rows in (initial_trips, updated_trips)
    ):
        assert (
            measure_shuffle_bytes(
                spark, lambda df=download_df: reloads.merge_trips(df, store)
            )
            < 80 * trip_count
        )
    assert_same_rows(
        store.read(reloads.UNIQUE_TRIPS),
        make_df(spark, "trips", initial_trips[:100] + updated_trips),
    )


@pytest.mark.parametrize("broadcast_bytes", [scratch.MAX_BROADCAST_BYTES, 0])
@pytest.mark.parametrize("others", [1, 9])
def test_merge_retry_is_correct_across_table_sizes_and_join_strategies(
    spark, new_store, monkeypatch, broadcast_bytes, others
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", broadcast_bytes)
    store = new_store()
    original_conf = spark.conf.getAll
    reloads.merge_trips(
        make_df(
            spark,
            "trips",
            [make_trip(id="both"), *make_wide_trips(others), make_trip(id="0", fare=1)],
        ),
        store,
    )
    download_df = make_df(
        spark,
        "trips",
        [
            make_trip(id="both", fare=None),
            make_trip(id="new", fare=2),
            make_trip(id="new", fare=1),
        ],
    )
    with stopped_before_commit():
        reloads.merge_trips(download_df, store)
    unchanged_rows = [(str(i), "kept", 10) for i in range(others)]
    merged_rows = collect_sorted_tuples(
        reloads.merge_trips(download_df, store), "id", "action", "fare"
    )
    assert merged_rows == [
        *unchanged_rows,
        ("both", "replaced", None),
        ("new", "inserted", 2),
    ]
    assert spark.conf.getAll == original_conf
