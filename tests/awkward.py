"""Synthetic edge-case tables for a small city, with ties, duplicates, nulls and deliberately corrupted text.

Values are drawn from short lists so that duplicate keys, exact ties and boundary values are common. A third of
the trips are duplicates of one row, and the dates cover New Year and the hour skipped by daylight saving time.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from functools import cache

from tests.samples import (
    make_arrow_table,
    make_response_body,
    make_multipolygon,
    point,
    report,
    responses,
    square,
    make_trip,
    format_us_time,
)

_DAYS = [
    datetime(2018, 12, 30),
    datetime(2018, 12, 31),
    datetime(2019, 3, 10),
    datetime(2019, 12, 29),
    datetime(2019, 12, 30),
    datetime(2019, 12, 31),
    datetime(2020, 3, 1),
    datetime(2020, 3, 8),
    datetime(2020, 3, 9),
]
_HOURS = [day + timedelta(hours=hour) for day in _DAYS for hour in (0, 1, 2, 3, 12, 23)]

_EDGE_CASE_STARTS = [
    None,
    "",
    "N/A",
    "03/08/2020 02:15:00 am",
    "03/08/2020 12:30:59 pM",
    "03/08/2020 00:15:00 AM",
    "03/08/2020 13:15:00 PM",
    "02/30/2020 01:00:00 AM",
    "13/01/2020 01:00:00 AM",
    "3/8/2020 1:15:00 AM",
    "03/08/2020 01:15:00 AM\n",
    " 03/08/2020 01:15:00 AM",
    "2020-03-08T01:15:00",
    "01/01/1900 12:45:00 AM",
    "02/29/2020 11:59:59 PM",
]
_AREAS = [
    "1",
    "2",
    "2",
    "3",
    "6",
    "8",
    "8",
    "8",
    "08",
    "0008",
    "12345",
    "NA",
    "",
    " 8",
    "８",
    None,
]
_COORDINATES = [
    "0",
    "0.25",
    "0.5",
    " 0.1 ",
    "1",
    "1.5",
    "2",
    "2.5",
    "7.5",
    "-3",
    "1000",
    "north",
    "NaN",
    "",
    None,
]


def _generate_trips(
    rng: random.Random, count: int, hours: list[datetime]
) -> list[dict]:
    def make_random_trip(start: datetime | str | None) -> dict:
        return make_trip(
            start,
            id=f"{rng.randrange(count * 2):x}",
            taxi=rng.choice(["A", "A", "B", "C", "a", "", None]),
            comm_pick=rng.choice(_AREAS),
            comm_drop=rng.choice([*_AREAS, "5", "40"]),
            dur=rng.choice([None, -5, 0, 1, 1.5, 300, 900, 900.9, 3600, 14400, 86000]),
            dist=rng.choice([None, 0, 0.2, 0.25, 1, 2, 3, 4.7, 100, 300]),
            fare=rng.choice([None, 0, -4.5, 3.25, 7.75, 10.1, 45, 499]),
            tip=rng.choice([None, 0, -0.0, 2.35]),
            extra=rng.choice([None, 0, 1.5]),
            trip_tot=rng.choice(
                [None, -1, 0, 12, 12, 12, 30.3, 30.3, 499.99, 500, 7000]
            ),
            company=rng.choice(["Cabs, Inc.", "cabs ", "Étoile", None]),
            pick_lat=rng.choice(_COORDINATES),
            pick_lon=rng.choice(_COORDINATES),
        )

    starts = [
        rng.choice(hours) + timedelta(minutes=15 * rng.randrange(4))
        for _ in range(count)
    ]
    return [
        make_random_trip(start)
        for start in [*starts, *_EDGE_CASE_STARTS, *_EDGE_CASE_STARTS]
    ]


def _generate_reports(rng: random.Random, hours: list[datetime]) -> list[dict]:
    rows = [
        report(None),
        report(hours[0], report="FM-15 "),
        report(hours[1], station="0"),
    ]
    for hour in hours:
        for minute in rng.choice([[], [53], [53], [53], [0, 30], [53, 53]]):
            tdry = rng.choice([None, -5, -3, 25, 30, 34, 35, 45, 45])
            precip = rng.choice([None, 0, 0, 0, 0.05, 0.2, 0.6, -0.01])
            rows.append(report(hour + timedelta(minutes=minute), tdry, precip))
    return rows + [rows[-1]] * 12


def _generate_response_bodies(rng: random.Random) -> list[str | None]:
    def make_forecast(
        issued_at: datetime, lead_hours: list[int], temperatures: list[float]
    ) -> str:
        hour = issued_at.replace(minute=0)
        rain_amounts = [None, None, None, 0, 0.1, 0.2, 0.5, 0.6, 1.1, -0.3]
        times = [hour + timedelta(hours=lead) for lead in lead_hours]
        hourly_points = [
            point(time, rng.choice(temperatures), rng.choice(rain_amounts))
            for time in times
        ]
        return make_response_body(point(issued_at, temperatures[0]), *hourly_points)

    normal_temps = [25, 30.5, 35.0, 41.27, 45, -5]
    latest_issued_at = datetime(2020, 3, 8, 1, 17)
    valid_payload = json.loads(
        make_forecast(datetime(2020, 3, 7, 23, 40), [1, 2, 3, 4], normal_temps)
    )
    newer_payload = json.loads(
        make_forecast(datetime(2020, 3, 9, 1), [1, 2], normal_temps)
    )
    return [
        make_forecast(latest_issued_at, [3, 2, 1], normal_temps),
        make_forecast(latest_issued_at, [*range(26, -2, -1), 0, 1], normal_temps),
        make_forecast(datetime(2019, 12, 31, 22, 5), [1, 2, 3], normal_temps),
        make_forecast(datetime(2020, 3, 1, 0, 5), [1, 2, 3, 12], [271.3, 280]),
        make_forecast(datetime(2020, 3, 4, 12), [], [30]),
        json.dumps(valid_payload),
        json.dumps(valid_payload, indent=2) + "\n",
        json.dumps({**valid_payload, "hourly": []}),
        json.dumps(
            {
                **valid_payload,
                "hourly": ["not a point", *valid_payload["hourly"][1:]],
                "misfit": 1,
                "seal": "x",
            }
        ),
        json.dumps(
            {
                **valid_payload,
                "current": {
                    **valid_payload["current"],
                    "rain": {"1h": "0.5"},
                    "snow": {"1h": 2},
                },
            }
        ),
        json.dumps(
            {**valid_payload, "current": {**valid_payload["current"], "rain": 3}}
        ),
        None,
        "",
        "[]",
        "<html>Gateway timeout</html>",
        json.dumps(newer_payload)[:-1],
        json.dumps(newer_payload) + " and more",
        json.dumps([newer_payload]),
        json.dumps({**newer_payload, "timezone_offset": "-21600"}),
        json.dumps({**newer_payload, "hourly": {}}),
        json.dumps({**newer_payload, "hourly": [*newer_payload["hourly"], None]}),
        json.dumps(
            {**newer_payload, "current": {**newer_payload["current"], "temp": "31"}}
        ),
    ]


def _format_csv_line(cells: list) -> str:
    texts = ["" if cell is None else str(cell).replace("\n", "") for cell in cells]
    return ",".join(f'"{text}"' if "," in text else text for text in texts)


def _build_line_archive(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (path, line_no, text)
        for path, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ][::-1]


def _build_trip_archive(trips: list[dict], columns: list[str]) -> list[tuple]:
    header = ",".join(columns)
    lines = [_format_csv_line([row.get(name) for name in columns]) for row in trips]
    start = format_us_time(_HOURS[-1])
    bad_numbers = f'x,A,{start},,"1,200",NaN,,,8,,$9.25,2f,,,9'
    malformed_lines = [
        "",
        "  ",
        header,
        "only,two",
        lines[0] + ",",
        lines[1] + ",x,y",
        bad_numbers,
    ]
    companies = [
        'Joe "Big, Fast" Cab',
        '"Joe ""Big, Fast"" Cab"',
        '"a"b',
        '""',
        '"',
        'Open "quote',
    ]
    malformed_lines += [
        f"q,A,{start},,60,1,,,8,,5,,,,5,Cash,{company},41.9,-87.6,,,,"
        for company in companies
    ]
    malformed_lines += [lines[2] + "," * 21_000, lines[3] + ',"x"' * 21_000]
    return _build_line_archive(
        {
            "taxi/2019/a.csv": [header, *lines[:150], *malformed_lines],
            "taxi/2020/deep/er/b c+d%20é.csv": [header.upper(), *lines[150:300]],
            "taxi/_late/.resent=1:[x]*.csv": [header + ",", *lines[300:320]],
            "taxi/2019/выгрузка_поездок_за_сентябрь.csv": [header, *lines[330:335]],
            "taxi/" + "nested folder/" * 22 + "a.csv": [header, *lines[335:340]],
            "taxi/" + "я_" * 150 + ".csv": [header, *lines[340:345]],
            "taxi/blank_header.csv": ["", *lines[320:330]],
            "taxi/header_only.csv": [header],
            "taxi/a.csv.bak": [header, *lines[:5]],
            "taxi/B.CSV": [header, *lines[:5]],
            "taxi_old/a.csv": [header, *lines[:5]],
            "../taxi/a.csv": [header, *lines[:5]],
        }
    )


def _build_weather_archive(reports: list[dict], columns: list[str]) -> list[tuple]:
    raw_rows = [
        {**row, "date": row["date"] and row["date"].isoformat()} for row in reports
    ]
    raw_rows += [
        {**raw_rows[-1], "tdry": "45s", "precip": "T"},
        {**raw_rows[-1], "date": "missing"},
    ]
    lines = [_format_csv_line([row.get(name) for name in columns]) for row in raw_rows]
    truncated_line = lines[5][:22]
    return _build_line_archive(
        {
            "weather/all.csv": [",".join(columns), *lines[:50], truncated_line],
            "weather/hourly_2020.csv": [",".join(columns), *lines[50:]],
            "weather/all.csv.old": ["x", lines[5]],
        }
    )


@cache
def tables() -> dict[str, list]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    reload_hours = [hour for hour in _HOURS if hour.year == 2020]
    trips = _generate_trips(rng, 500, _HOURS)
    trips += [
        make_trip(datetime(2019, 12, 31, 23, 45), file_year=2020, taxi=cab)
        for cab in "AD"
    ]
    trips += [
        make_trip(comm_pick=None, pick_lon=x, pick_lat=y)
        for x in _COORDINATES[:9]
        for y in _COORDINATES[:9]
    ]
    retained_trips = [
        row for row in trips if row["file_year"] == 2020 and rng.random() < 0.9
    ]
    reloaded_trips = (
        retained_trips
        + retained_trips[:20]
        + _generate_trips(rng, 40, reload_hours)
        + [make_trip(datetime(2019, 12, 30, 23), file_year=2020)]
    )
    reports = _generate_reports(rng, _HOURS)

    trip_fields = list(make_arrow_table("trips", []).schema)[:-1]
    trip_columns = [field.name for field in trip_fields]
    trip_types = [str(field.type) for field in trip_fields]
    weather_columns = [f"field_{number:03d}" for number in range(1, 125)]
    weather_columns[:3], weather_columns[43:45] = ["station", "date", "report"], [
        "tdry",
        "precip",
    ]
    type_overrides = {"date": "timestamp", "tdry": "float", "precip": "float"}
    weather_types = [type_overrides.get(name, "string") for name in weather_columns]
    return {
        "trips": trips
        + [make_trip(datetime(2020, 3, 8, 2, 30), id="copied")] * (len(trips) // 2),
        "trip_reload": reloaded_trips,
        "weather_obs": reports,
        "weather_reload": _generate_reports(rng, reload_hours),
        "forecast_payloads": responses(*_generate_response_bodies(rng)),
        "trip_csv_lines": _build_trip_archive(trips, trip_columns),
        "weather_csv_lines": _build_weather_archive(reports, weather_columns),
        "csv_schemas": [
            (
                "taxi",
                ",".join([*trip_columns, ""])
                + "\n"
                + ",".join([*trip_types, "string"]),
            ),
            ("weather", ",".join(weather_columns) + "\n" + ",".join(weather_types)),
        ],
        "area_boundaries": [
            (
                "1",
                "WITH A HOLE",
                make_multipolygon([square(0, 0), square(0.25, 0.25, 0.5)]),
            ),
            ("2", "WITH AN EXCLAVE", make_multipolygon([square(1, 0)], [square(7, 7)])),
            ("10", "BEYOND THE RANGE", make_multipolygon([square(0, 1)])),
            ("4", "WITHOUT RIDES", make_multipolygon([[(1, 1), (2, 1), (1, 2)]])),
            ("8", "CORNER ONLY", make_multipolygon([square(2, 1)])),
            ("5", "EMPTY ISLAND", make_multipolygon([square(20, 20)])),
        ],
    }
