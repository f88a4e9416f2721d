"""Builders for small test inputs. All trips, weather reports and weather responses are synthetic."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from curbcast.model import DEFAULT_RULES
from curbcast.sources.inputs import SCHEMAS

UTC_OFFSET = -21600

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "float": pa.float32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<int>": pa.list_(pa.int32()),
}


def make_arrow_table(table_or_ddl: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from dicts or tuples. `table_or_ddl` is an input table name or DDL like `a int, b float`."""
    fields = [
        column.split() for column in SCHEMAS.get(table_or_ddl, table_or_ddl).split(",")
    ]
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in fields])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, table_or_ddl: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame from dicts or tuples. See `make_arrow_table` for the arguments."""
    return spark.createDataFrame(
        make_arrow_table(table_or_ddl, rows), SCHEMAS.get(table_or_ddl, table_or_ddl)
    )


def append_input_file(
    input_dir: Path, table: str, rows: Iterable[Mapping | Sequence]
) -> None:
    """Atomically add a Parquet file to an input table, so a running stream never reads a partial file."""
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(make_arrow_table(table, rows), input_dir / "landing")
    (input_dir / "landing").rename(table_dir / file_name)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row) for row in selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def format_us_time(time: datetime) -> str:
    return time.strftime("%m/%d/%Y %I:%M:%S %p")


def make_trip(start: datetime | str | None = datetime(2020, 1, 6, 8), **values) -> dict:
    """Build a default $10 trip record, with field overrides from `values`."""
    defaults = {
        "id": "t",
        "taxi": "A",
        "comm_pick": "8",
        "dur": 600,
        "dist": 2,
        "fare": 10,
        "trip_tot": 10,
    }
    if isinstance(start, datetime):
        return {
            **defaults,
            "start_str": format_us_time(start),
            "file_year": start.year,
            **values,
        }
    return {**defaults, "start_str": start, "file_year": 2020, **values}


def make_wide_trips(count: int, **values) -> list[dict]:
    """Build trips with unique ids, cycling through 1,000 taxi ids of 128 hex digits each."""
    taxi_ids = [hashlib.sha512(str(i).encode()).hexdigest() for i in range(1000)]
    return [
        make_trip(id=str(i), taxi=taxi_ids[i % len(taxi_ids)], **values)
        for i in range(count)
    ]


def report(
    date: datetime | None,
    dry_bulb_temp: float | None = 30,
    precip: float | None = 0,
    **values,
) -> dict:
    """Build an hourly weather report for the city's station, with field overrides from `values`."""
    defaults = {"station": DEFAULT_RULES.station, "report": DEFAULT_RULES.report}
    return {
        **defaults,
        "date": date,
        "tdry": dry_bulb_temp,
        "precip": precip,
        "file_year": date.year if date else 2020,
        **values,
    }


def point(local_time: datetime, temp: float = 30.0, rain: float | None = None) -> dict:
    seconds = (local_time - datetime(1970, 1, 1)) // timedelta(seconds=1)
    return {
        "dt": seconds - UTC_OFFSET,
        "temp": temp,
        **({} if rain is None else {"rain": {"1h": rain}}),
    }


def make_response_body(current: dict, *forecast_points: dict) -> str:
    """Build a valid response body. The first hourly entry has an extreme temperature to expose accidental use."""
    return json.dumps(
        {
            "timezone_offset": UTC_OFFSET,
            "current": current,
            "hourly": [{**current, "temp": 199}, *forecast_points],
        }
    )


def responses(*bodies: str | None, first_id: int = 1) -> list[tuple]:
    return [
        (payload_id, datetime(2020, 1, 1), body)
        for payload_id, body in enumerate(bodies, start=first_id)
    ]


def make_multipolygon(*polygons: Sequence[Sequence[Sequence[float]]]) -> str:
    """Build a GeoJSON `MultiPolygon` from polygons given as lists of open rings."""
    closed_polygons = [[[*ring, ring[0]] for ring in polygon] for polygon in polygons]
    return json.dumps({"type": "MultiPolygon", "coordinates": closed_polygons})


def square(x: float, y: float, size: float = 1) -> list[tuple[float, float]]:
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size)]
