"""Tests that streaming results match batch results regardless of arrival order, batching, restarts and replays."""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from curbcast.jobs.forecast import read_forecasts
from curbcast.jobs.history import build_history
from curbcast.model import AREA_HOURS
from curbcast.queries.workspace import Workspace
from curbcast.session import create_stateful_session
from curbcast.sources.csv_files import CsvFolder
from curbcast.streaming import forecasts, trips
from curbcast.streaming.sinks import appended_rows_path
from tests import awkward
from tests.compare import assert_same_rows, run_sql
from tests.samples import append_input_file, report, make_trip, collect_sorted_tuples
from tests.stops import stopped_before_commit

BATCHES = 3


@pytest.fixture(scope="module")
def work(spark, awkward_folder) -> Workspace:
    return Workspace(spark, str(awkward_folder))


@pytest.fixture
def landing(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "landing"))


@pytest.fixture
def store(new_store):
    return new_store()


def uncommit_last_batch(root: str) -> None:
    """Delete the last checkpoint commit to simulate a crash after the sink write, so Spark replays the batch."""
    commits_dir = Path(root) / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed(landing, store):
    """Return a function that streams the edge-case tables in random-order batches, replaying a batch on each restart."""

    def run(start_query: Callable[[], StreamingQuery], *tables: str) -> None:
        rows_by_table = {table: awkward.tables()[table] for table in tables}
        shuffled_rows = {
            table: random.Random(3).sample(
                rows_by_table[table], len(rows_by_table[table])
            )
            for table in tables
        }
        for batch_index in range(BATCHES):
            for table in tables:
                append_input_file(
                    Path(landing.folder),
                    table,
                    shuffled_rows[table][batch_index::BATCHES],
                )
            if batch_index > 0:
                uncommit_last_batch(store.root)
            start_query().awaitTermination()

    return run


def test_area_hours_match_batch_result(feed, landing, store, awkward_folder):
    feed(lambda: trips.maintain_area_hours(landing.stream("trips"), store), "trips")
    assert store.snapshot().version == BATCHES
    assert_same_rows(
        store.read(AREA_HOURS), run_sql("stream_hourly_area_metrics", awkward_folder)
    )


@pytest.mark.parametrize("kept", ["hours", "history", "shifts"])
def test_late_trip_is_read_once_and_rewrites_only_affected_partitions(
    landing, store, kept
):
    days = [datetime(2020, 1, day, 8) for day in (6, 7, 13)]
    append_input_file(
        Path(landing.folder), "weather_obs", [report(day) for day in days]
    )
    start_query = {
        "hours": trips.maintain_area_hours,
        "history": lambda trips_df, target_store: trips.maintain_area_history(
            trips_df, landing.read("weather_obs"), target_store
        ),
        "shifts": trips.maintain_shifts,
    }[kept]

    def ingest_and_list_files(start_times: list[datetime]) -> set[str]:
        append_input_file(
            Path(landing.folder),
            "trips",
            [make_trip(start_time) for start_time in start_times],
        )
        query = start_query(landing.stream("trips"), store)
        query.awaitTermination()
        assert (query.lastProgress.numInputRows, query.lastProgress.stateOperators) == (
            len(start_times),
            [],
        )
        return {
            path
            for table in store.snapshot().tables
            for path in store.read(table).inputFiles()
        }

    changed_files = ingest_and_list_files(days) ^ ingest_and_list_files(days[:1])
    assert changed_files and all(
        Path(path).parent.name.endswith(("2020-01-06", "part=1"))
        for path in changed_files
    )


def test_late_ride_merges_into_shift_started_days_earlier(landing, store):
    for ride in (
        make_trip(datetime(2020, 1, 6, 8), dur=4 * 86400),
        make_trip(datetime(2020, 1, 10, 9)),
    ):
        append_input_file(Path(landing.folder), "trips", [ride])
        trips.maintain_shifts(landing.stream("trips"), store).awaitTermination()
    assert collect_sorted_tuples(store.read(trips.SHIFTS), "rides") == [(2,)]


@pytest.mark.parametrize("cab_buckets", [1, 3])
def test_shifts_match_batch_result(feed, landing, store, awkward_folder, cab_buckets):
    feed(
        lambda: trips.maintain_shifts(
            landing.stream("trips"), store, cab_buckets=cab_buckets
        ),
        "trips",
    )
    assert_same_rows(store.read(trips.SHIFTS), run_sql("cab_shifts", awkward_folder))


def test_late_ride_merges_shifts_across_month_boundary_without_rewriting_other_months(
    landing, store
):
    def ingest_trips(*start_times: str) -> None:
        append_input_file(
            Path(landing.folder),
            "trips",
            [make_trip(start_time) for start_time in start_times],
        )
        trips.maintain_shifts(landing.stream("trips"), store).awaitTermination()

    ingest_trips(
        "06/01/2019 08:00:00 AM", "01/31/2020 10:00:00 PM", "02/01/2020 02:00:00 AM"
    )
    june_files = [
        path for path in store.read(trips.SHIFTS).inputFiles() if "2019-06-01" in path
    ]
    ingest_trips("02/01/2020 12:00:00 AM")
    assert collect_sorted_tuples(store.read(trips.SHIFTS), "rides") == [(1,), (3,)]
    assert june_files and set(june_files) < set(store.read(trips.SHIFTS).inputFiles())


def test_batch_that_fails_before_commit_is_applied_exactly_once(landing, store):
    def run_stream() -> None:
        trips.maintain_area_hours(landing.stream("trips"), store).awaitTermination()

    append_input_file(Path(landing.folder), "trips", [make_trip()])
    run_stream()
    append_input_file(Path(landing.folder), "trips", [make_trip(), make_trip(taxi="B")])
    with stopped_before_commit():
        run_stream()
    assert collect_sorted_tuples(store.read(AREA_HOURS), "taxis", "rides") == [(1, 1)]
    run_stream()
    assert collect_sorted_tuples(store.read(AREA_HOURS), "taxis", "rides") == [(2, 3)]


def test_store_rejects_stream_after_checkpoint_loss(landing, store):
    append_input_file(Path(landing.folder), "trips", [make_trip()])
    trips.maintain_shifts(landing.stream("trips"), store).awaitTermination()
    Path(store.root, "checkpoint").rename(Path(store.root, "set aside"))
    with pytest.raises(Exception, match="built under another checkpoint"):
        trips.maintain_shifts(landing.stream("trips"), store).awaitTermination()


def test_most_duplicates_are_dropped_before_stateful_deduplication(
    spark, landing, store
):
    append_input_file(Path(landing.folder), "trips", [make_trip()] * 30_000)
    query = trips.deduplicate_trips(landing.stream("trips"), store.root)
    query.awaitTermination()
    assert spark.read.parquet(appended_rows_path(store.root)).count() == 1
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_deduplicated_trips_match_batch_result(
    spark, feed, landing, store, awkward_folder
):
    def start_query() -> StreamingQuery:
        return trips.deduplicate_trips(
            landing.stream("trips").unionByName(landing.stream("trip_reload")),
            store.root,
        )

    feed(start_query, "trips", "trip_reload")
    assert_same_rows(
        spark.read.parquet(appended_rows_path(store.root)),
        run_sql("stream_trip_dedup", awkward_folder),
    )


def test_each_trip_file_is_ingested_exactly_once(spark, work, store, tmp_path):
    line = "t,A,01/06/2020 08:00:00 AM,,600,2,,,8,,10,,,,10\n"
    csv_source = CsvFolder(spark, str(tmp_path), work.csv_schema("taxi"))
    for name in ("a.csv", "deep/b.csv", "c.csv.bak"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("header\n" + line * 2)
        trips.ingest_rides(csv_source.stream(), store.root).awaitTermination()
        uncommit_last_batch(store.root)
    ingested_df = spark.read.parquet(appended_rows_path(store.root))
    assert (
        collect_sorted_tuples(ingested_df, "file_path", "permile")
        == [("a.csv", 5)] * 2 + [("deep/b.csv", 5)] * 2
    )


def test_forecast_observation_join_matches_batch_result(
    spark, feed, landing, store, awkward_folder
):
    def start_query() -> StreamingQuery:
        input_streams = landing.stream("forecast_payloads"), landing.stream(
            "weather_obs"
        )
        return forecasts.join_with_observations(*input_streams, store.root)

    feed(start_query, "forecast_payloads", "weather_obs")
    joined_df = spark.read.parquet(appended_rows_path(store.root))
    assert_same_rows(joined_df, run_sql("stream_forecast_vs_observed", awkward_folder))


def test_starting_stream_does_not_modify_session_config(spark, landing, store):
    append_input_file(Path(landing.folder), "trips", [make_trip()])
    original_conf = spark.conf.getAll
    trips.deduplicate_trips(landing.stream("trips"), store.root).awaitTermination()
    assert spark.conf.getAll == original_conf


def test_stateful_session_inherits_config_and_applies_defaults(spark, with_setting):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    with_setting("spark.sql.shuffle.partitions", "5")
    with_setting(provider_key, "")
    spark.conf.unset(provider_key)
    stateful_session = create_stateful_session(spark)
    assert stateful_session.conf.get(
        "spark.sql.shuffle.partitions"
    ) == "5" and "RocksDB" in stateful_session.conf.get(provider_key)
    assert spark.conf.get(provider_key, None) is None
