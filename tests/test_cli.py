"""End-to-end tests for the CLI commands, using small synthetic input files."""

from __future__ import annotations

from datetime import datetime

import pytest

from curbcast.cli import main
from curbcast.model import AREA, CITY
from curbcast.sources.database import SETTINGS_PREFIX, Database
from curbcast.sources.table_set import TableSet
from curbcast.streaming.sinks import appended_rows_path
from tests import awkward
from tests.samples import make_response_body, point, collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path, awkward_folder):
    """Return a CLI runner that maps each directory option to a matching subdirectory of tmp_path.

    The exception is --tables, which points to the edge-case dataset.
    """
    contents = {
        "schemas/taxi_schema.csv": dict(awkward.tables()["csv_schemas"])["taxi"],
        "schemas/weather_schema.csv": "station,date,report,tdry,precip\nstring,timestamp,string,float,float\n",
        "files/taxi/2020/a.csv": "header\nt,A,01/06/2020 08:00:00 AM,,600,2,,,8,,10,2,,,12\n",
        "files/weather/a.csv": (
            "header\n72534014819,2020-01-06T08:53:00,FM-15,31,T\nother,2020-01-06T08:53:00,FM-15,50,\n"
        ),
        "responses/a.json": make_response_body(
            point(datetime(2020, 3, 9, 1, 17)),
            *[point(datetime(2020, 3, 9, h)) for h in (2, 3)],
        ),
    }
    for name, text in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)

    def run_command(name: str, dir_options: str, *extra_args: str) -> None:
        paths = {
            option: awkward_folder if option == "tables" else tmp_path / option
            for option in dir_options.split()
        }
        main(
            [
                name,
                *[f"--{option}={path}" for option, path in paths.items()],
                *extra_args,
            ]
        )

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda folder, table: TableSet(spark, str(tmp_path / folder)).read(table)


def test_install_then_stream_new_responses(run, stored, tmp_path, capsys):
    run("install", "files schemas responses history published")
    assert (
        collect_sorted_tuples(
            stored("published", AREA.forecast_table), "comm_pick", "d_hr_cab"
        )
        == [(8, 12)] * 3
    )

    run("prepare-dashboard", "published out")
    assert collect_sorted_tuples(stored("out", "time_options"), "step", "label") == [
        (0, "now"),
        (1, "Mon 2 AM"),
        (2, "Mon 3 AM"),
    ]
    assert collect_sorted_tuples(stored("out", "city_series"), "step", "label")[0] == (
        0,
        "Mar 9, 1 AM",
    )
    assert stored("out", "map_frames").count() == 12

    run("stream-forecasts", "responses history published", "--once")
    (tmp_path / "responses/b.json").write_text(
        make_response_body(point(datetime(2020, 3, 9, 4)))
    )
    run("stream-forecasts", "responses history published", "--once")
    assert collect_sorted_tuples(stored("published", CITY.forecast_table), "time") == [
        (datetime(2020, 3, 9, 4),)
    ]

    main(["list-unused", f"--store={tmp_path / 'published'}"])
    assert len(capsys.readouterr().out.splitlines()) == 2


def test_custom_rules_propagate_to_database_export(spark, run, with_setting, tmp_path):
    (tmp_path / "responses/a.json").write_text(
        make_response_body(point(datetime(2020, 3, 9, 1, 17), temp=45, rain=4))
    )
    run("build-history", "files schemas history", "--station=other")
    run(
        "publish-forecast",
        "responses history published",
        "--history-bins",
        "--precip-scale=0.25",
    )
    with pytest.raises(SystemExit, match="jdbc.url"):
        run("export-history", "history")

    database = Database.in_memory(spark)
    with_setting(f"{SETTINGS_PREFIX}url", database.options["url"])
    run("export-history", "history")
    run("export-forecast", "published")
    assert collect_sorted_tuples(
        database.read(CITY.history_table), "trnd", "d_hr_cab"
    ) == [(50, 12)]
    exported = collect_sorted_tuples(
        database.read(AREA.forecast_table), "time", "precip", "d_hr_cab"
    )
    assert exported == [(datetime(2020, 3, 9, 1, 17), 1, 12)]


def test_publish_fails_without_valid_response(run, tmp_path):
    (tmp_path / "responses/a.json").write_text("{}")
    with pytest.raises(SystemExit, match="no usable weather response"):
        run("publish-forecast", "responses history published")


def test_download_ingestion_commands(run, stored, tmp_path):
    run("store-inputs", "tables inputs")
    run("refresh-history", "tables inputs history")
    rebuilt_rows = collect_sorted_tuples(
        stored("history", AREA.history_table), "comm_pick", "avged_over"
    )
    run("start-area-history", "tables history")
    run("update-area-history", "tables history")
    assert (
        collect_sorted_tuples(
            stored("history", AREA.history_table), "comm_pick", "avged_over"
        )
        == rebuilt_rows
    )

    run("stream-latest-predictions", "responses history out", "--once")
    assert stored("out", "latest_predictions").count() == 3

    report_count = stored("inputs", "weather").count()
    (tmp_path / "no_reports.csv").write_text("header\n")
    file_args = (
        f"--trip-files={tmp_path}/files/taxi/2020/a.csv",
        f"--weather-files={tmp_path}/no_reports.csv",
    )
    run(
        "take-download",
        "schemas responses inputs history published",
        "--year=2020",
        *file_args,
    )
    assert collect_sorted_tuples(
        stored("inputs", "trips").filter("file_year = 2020"), "id", "trip_tot"
    ) == [("t", 12)]
    assert (
        stored("inputs", "weather").count(),
        stored("published", CITY.forecast_table).count(),
    ) == (report_count, 3)


@pytest.mark.parametrize(
    ("command", "folders", "table"),
    [
        ("merge-trips", "tables inputs", "unique_trips"),
        ("ingest-files", "files schemas out", "typed_weather"),
        ("audit-files", "files schemas out", "quarantined_lines"),
        ("validate-responses", "responses out", "response_status"),
        ("stream-area-hours", "tables out", "area_hours"),
        ("stream-area-history", "tables out", "areahistory"),
        ("stream-shifts", "tables out", "shifts"),
    ],
)
def test_command_writes_output_table(run, stored, command, folders, table):
    run(command, folders, *(["--once"] if command.startswith("stream") else []))
    assert not stored(folders.split()[-1], table).isEmpty()


@pytest.mark.parametrize(
    ("command", "folders"),
    [
        ("stream-rides", "files schemas"),
        ("stream-distinct-trips", "tables"),
        ("stream-forecast-errors", "responses tables"),
    ],
)
def test_streaming_command_appends_rows(spark, run, tmp_path, command, folders):
    run(command, f"{folders} out", "--once")
    assert not spark.read.parquet(appended_rows_path(str(tmp_path / "out"))).isEmpty()


def test_query_writes_output_and_refuses_to_overwrite(spark, run, tmp_path):
    run("query", "tables out", "--name=weather_binned")
    assert "timernd" in spark.read.parquet(str(tmp_path / "out")).columns
    with pytest.raises(Exception, match="already exists"):
        run("query", "tables out", "--name=weather_binned")
