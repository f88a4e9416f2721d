"""Tests that batch jobs overwrite only the affected data, tolerate interruption, and are idempotent."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest

from curbcast.jobs import forecast, history, incremental, ingest, reloads
from curbcast.model import AREA, AREA_HOURS, CITY, CITY_HOURS, GRAINS
from curbcast.plans.audits import validate_lines
from curbcast.queries.workspace import Workspace, union_by_grain
from curbcast.sources.csv_files import CsvSchema
from curbcast.sources.database import SETTINGS_PREFIX, Database
from tests.compare import assert_same_rows
from tests.samples import (
    make_response_body,
    make_df,
    point,
    report,
    responses,
    make_trip,
    collect_sorted_tuples,
)
from tests.stops import stopped_before_commit


@pytest.fixture(scope="module")
def work(spark, awkward_folder) -> Workspace:
    return Workspace(spark, str(awkward_folder))


@pytest.fixture(scope="module")
def stored_history(work):
    return work.history_store(*GRAINS)


def test_publish_updates_both_forecast_tables_atomically(
    spark, stored_history, new_store
):
    forecast_store = new_store()

    def publish(payload_id: int, body: str) -> bool:
        payloads_df = make_df(
            spark, "forecast_payloads", responses(body, first_id=payload_id)
        )
        return forecast.publish_forecast(payloads_df, stored_history, forecast_store)

    def get_published_versions() -> set[tuple]:
        return set(
            collect_sorted_tuples(
                union_by_grain(forecast.read_forecasts(forecast_store)),
                "grain",
                "payload_id",
            )
        )

    assert not publish(1, "{}")
    assert get_published_versions() == set()
    assert publish(2, make_response_body(point(datetime(2020, 3, 8, 1))))
    with stopped_before_commit():
        publish(3, make_response_body(point(datetime(2020, 3, 8, 2))))
    assert not publish(4, "{}")
    assert get_published_versions() == {("area", 2), ("city", 2)}
    assert publish(3, make_response_body(point(datetime(2020, 3, 8, 2))))
    assert get_published_versions() == {("area", 3), ("city", 3)}


def test_empty_forecast_tables_match_published_schema(work, stored_history, new_store):
    forecast_store = new_store()
    initial_dtypes = union_by_grain(forecast.read_forecasts(forecast_store)).dtypes
    forecast.publish_forecast(
        work.read("forecast_payloads"), stored_history, forecast_store
    )
    assert (
        union_by_grain(forecast.read_forecasts(forecast_store)).dtypes == initial_dtypes
    )


def test_empty_download_is_noop(spark, new_store):
    store = new_store()
    for rows in ([make_trip(), make_trip()], []):
        reloads.replace_years({reloads.TRIPS: make_df(spark, "trips", rows)}, store)
    assert store.read(reloads.TRIPS).count() == 2


def test_merge_moves_trip_between_year_partitions_and_is_idempotent(spark, new_store):
    store = new_store()
    initial_trips = [
        make_trip(id="old", file_year=2018),
        make_trip(id="moved", file_year=2019),
    ]
    reloads.merge_trips(make_df(spark, "trips", initial_trips), store)
    unaffected_files = (
        store.snapshot().read(reloads.UNIQUE_TRIPS, ["2018"]).inputFiles()
    )
    updates_df = make_df(
        spark,
        "trips",
        [
            make_trip(id="moved", fare=None),
            make_trip(id="new", fare=1),
            make_trip(id="new", fare=2),
        ],
    )
    merged_df = reloads.merge_trips(updates_df, store)
    assert collect_sorted_tuples(merged_df, "id", "action", "file_year", "fare") == [
        ("moved", "replaced", 2020, None),
        ("new", "inserted", 2020, 2),
        ("old", "kept", 2018, 10),
    ]
    assert_same_rows(
        reloads.merge_trips(updates_df, store).drop("action"), merged_df.drop("action")
    )
    assert set(unaffected_files) < set(store.read(reloads.UNIQUE_TRIPS).inputFiles())


def test_reload_without_valid_rides_still_overwrites_year(spark, new_store):
    store = new_store()
    observations_df = make_df(
        spark, "weather_obs", [report(datetime(2020, 1, 6, 8, 53))]
    )
    incremental.initialize_history(
        make_df(spark, "trips", [make_trip()]), observations_df, store
    )
    changes_df = incremental.update_history(
        make_df(spark, "trips", [make_trip(trip_tot=None)]), observations_df, store
    )
    assert collect_sorted_tuples(changes_df, "action", "old_avged_over") == [
        ("deleted", 1)
    ]
    assert store.read(AREA.history_table).isEmpty()


def test_initialize_history_reads_each_trip_once(spark, new_store):
    read_count = spark.sparkContext.accumulator(0)
    trips_df = make_df(
        spark, "trips", [make_trip(), make_trip(datetime(2019, 1, 7, 8))]
    )
    instrumented_df = trips_df.rdd.map(lambda row: read_count.add(1) or row).toDF(
        trips_df.schema
    )
    incremental.initialize_history(
        instrumented_df, make_df(spark, "weather_obs", []), new_store()
    )
    assert read_count.value == 2


@pytest.mark.parametrize("stored_whole", [False, True])
def test_update_rewrites_only_affected_calendar_year_partitions(
    spark, new_store, stored_whole
):
    untouched_ts, emptied_ts, shared_ts, current_ts = timestamps = [
        datetime(year, 1, 6, 8) for year in (2017, 2018, 2019, 2020)
    ]
    retained_trips = [
        make_trip(untouched_ts),
        make_trip(shared_ts),
        make_trip(shared_ts.replace(hour=9)),
    ]
    replaced_trips = [
        make_trip(emptied_ts, file_year=2020),
        make_trip("01/06/0099 08:00:00 AM"),
        make_trip(current_ts),
    ]
    new_trips = [
        make_trip(shared_ts, file_year=2020),
        make_trip(current_ts, taxi=None, comm_pick=None),
        make_trip(None),
    ] * 2
    observations_df = make_df(
        spark,
        "weather_obs",
        [report(ts.replace(hour=hour)) for ts in timestamps for hour in (8, 9)],
    )
    store, rebuilt_store = new_store(), new_store()
    incremental.initialize_history(
        make_df(spark, "trips", retained_trips + replaced_trips), observations_df, store
    )
    if stored_whole:
        store.replace({table: store.read(table) for table in (AREA_HOURS, CITY_HOURS)})
    initial_snapshot = store.snapshot()
    incremental.update_history(
        make_df(spark, "trips", new_trips), observations_df.limit(0), store
    )

    history.build_history(
        make_df(spark, "trips", retained_trips + new_trips),
        observations_df,
        rebuilt_store,
    )
    assert_same_rows(
        union_by_grain(history.read_history(store)),
        union_by_grain(history.read_history(rebuilt_store)),
    )
    for table in (AREA_HOURS, CITY_HOURS):
        assert store.snapshot().partitions(table) == ["2017", "2019", "2020"]
        retained_files = set(initial_snapshot.read(table).inputFiles()) & set(
            store.read(table).inputFiles()
        )
        assert retained_files == set(
            initial_snapshot.read(table, ["2017"]).inputFiles()
        )


class TestDatabaseExport:
    @pytest.fixture
    def database(self, spark, with_setting) -> Database:
        with_setting(f"{SETTINGS_PREFIX}url", Database.in_memory(spark).options["url"])
        return Database.from_settings(spark)

    def test_replaces_rows_and_preserves_table_schema(self, database, stored_history):
        tables = history.read_history(stored_history)
        database.replace_rows(
            CITY.history_table,
            tables[CITY].limit(1).selectExpr("*", "int(NULL) AS own_column"),
        )
        history.export_history(tables, database)
        history.export_history(tables, database)
        assert_same_rows(database.read(AREA.history_table), tables[AREA])
        assert_same_rows(
            database.read(CITY.history_table),
            tables[CITY].selectExpr("*", "int(NULL) AS own_column"),
        )

    def test_pushes_down_range_predicates(self, database, stored_history, capsys):
        tables = history.read_history(stored_history)
        history.export_history(tables, database)
        filtered_df = history.read_exported_history(
            database, day_min=7, trnd_min=30, trnd_max=40
        )[CITY]
        assert_same_rows(
            filtered_df, tables[CITY].filter("day = 7 AND trnd IN (30, 40)")
        )
        filtered_df.explain("formatted")
        plan = capsys.readouterr().out
        assert "*GreaterThanOrEqual(day,7)" in plan and "numPartitions=7" in plan

    def test_updates_both_forecast_tables_in_one_transaction(
        self, spark, database, stored_history, new_store
    ):
        def export(payload_id: int, body: str) -> None:
            payloads_df = make_df(
                spark, "forecast_payloads", responses(body, first_id=payload_id)
            )
            forecast_store = new_store()
            forecast.publish_forecast(payloads_df, stored_history, forecast_store)
            forecast.export_forecasts(forecast_store, database)

        def get_exported_versions() -> set[tuple]:
            return set(
                collect_sorted_tuples(
                    union_by_grain(forecast.read_exported_forecasts(database)),
                    "grain",
                    "payload_id",
                    "step",
                )
            )

        current_point = point(datetime(2020, 3, 8, 1))
        next_point = point(datetime(2020, 3, 8, 2))
        export(1, "{}")
        assert get_exported_versions() == set()
        export(2, make_response_body(current_point, next_point))
        database._commit(
            [
                f'ALTER TABLE {CITY.forecast_table} ADD CONSTRAINT refused CHECK ("payload_id" <> 3)'
            ]
        )
        with pytest.raises(Exception, match="REFUSED"):
            export(3, make_response_body(current_point))
        export(4, "{}")
        assert get_exported_versions() == {
            (grain, 2, step) for grain in ("area", "city") for step in (0, 1)
        }
        export(5, make_response_body(current_point))
        assert get_exported_versions() == {("area", 5, 0), ("city", 5, 0)}

    def test_reloads_when_task_retry_writes_duplicates(self, spark, database):
        df = make_df(spark, "number int", [(1,), (2,)])
        original_read = Database.read
        pending_duplicates = [df]

        def read_after_task_retry(self, table):
            while pending_duplicates:
                pending_duplicates.pop().write.jdbc(
                    database.options["url"], "numbers", mode="append"
                )
            return original_read(self, table)

        with mock.patch.object(Database, "read", read_after_task_retry):
            database.replace_rows("numbers", df)
        assert collect_sorted_tuples(database.read("numbers")) == [(1,), (2,)]


def test_malformed_lines_are_quarantined_with_reasons(spark, new_store):
    # The input includes intentionally malformed lines.
    raw_lines = ["size,name", "1,fine", "", "T", "2,a,b", 'x,"a,b"']
    lines_df = make_df(
        spark,
        "trip_csv_lines",
        [("taxi/a.csv", line_no, text) for line_no, text in enumerate(raw_lines, 1)],
    )
    store = new_store()
    ingest.audit_files(
        [validate_lines(lines_df, "taxi", CsvSchema.parse("size,name\nfloat,string"))],
        store,
    )
    assert collect_sorted_tuples(store.read(ingest.FILE_AUDIT)) == [
        ("taxi", "taxi/a.csv", True, True, 4, 1, 1, 2, 3)
    ]
    assert collect_sorted_tuples(
        store.read(ingest.QUARANTINED_LINES),
        "file_path",
        "line_no",
        "reason",
        "line_text",
    ) == [
        ("taxi/a.csv", 4, "short,bad_cell", "T"),
        ("taxi/a.csv", 5, "long", "2,a,b"),
        ("taxi/a.csv", 6, "bad_cell", 'x,"a,b"'),
    ]


def test_invalid_responses_are_quarantined_with_bodies(spark, new_store):
    store = new_store()
    payloads = responses(make_response_body(point(datetime(2020, 3, 8, 1))), "{}", None)
    ingest.validate_responses(make_df(spark, "forecast_payloads", payloads), store)
    assert collect_sorted_tuples(
        store.read(ingest.QUARANTINED_RESPONSES), "payload_id", "status", "body"
    ) == [
        (2, "incomplete", "{}"),
        (3, "unreadable", None),
    ]
