"""Strict string parsers. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

# Fast path: nearly all numbers have this format, which is cheap to match and too short to overflow.
_SHORT_DECIMAL_PATTERN = r"\A-?\d{1,30}+\.?+\d{0,8}+\z"
_DECIMAL_PATTERN = r"\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"
_ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"
_US_TIME_PATTERN = (
    r"\A\d\d/\d\d/(?!0000)\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]\z"
)
_AREA_ID_PATTERN = r"\A\d{1,4}\z"


def prevent_inlining(expr: Column) -> Column:
    """Prevent Catalyst from inlining an expensive expression into downstream filters.

    Predicate pushdown substitutes projected expressions into filters, so each filter parses every row again.
    A generator acts as a pushdown barrier, and exploding a single element has negligible overhead.
    """
    return explode(array(expr))


def parse_number(column: str, number_type: str = "double") -> Column:
    """Parse a finite decimal number. Unlike a cast, this rejects `NaN`, `Infinity` and `12f`."""
    cast_sql = f"try_cast({column} AS {number_type})"
    return F.expr(
        f"""CASE WHEN {column} RLIKE r'{_SHORT_DECIMAL_PATTERN}' THEN {cast_sql}
                 WHEN {column} RLIKE r'{_DECIMAL_PATTERN}' AND abs({cast_sql}) < double('Infinity') THEN {cast_sql} END"""
    )


def parse_iso_time(column: str) -> Column:
    """Parse a string like `2020-01-06T08:53:00` as a `timestamp_ntz`."""
    return F.expr(
        f"if({column} RLIKE r'{_ISO_TIME_PATTERN}', try_cast({column} AS timestamp_ntz), NULL)"
    )


def _substr_int_sql(column: str, start: int, length: int = 2) -> str:
    return f"int(substr(`{column}`, {start}, {length}))"


def parse_us_hour(column: str) -> Column:
    """Parse a valid, zero-padded timestamp like `01/06/2020 08:45:00 AM`, truncated to the hour."""
    hour_sql = f"{_substr_int_sql(column, 12)} % 12 + if(substr(`{column}`, 21, 1) IN ('P', 'p'), 12, 0)"
    date_sql = f"{_substr_int_sql(column, 7, 4)}, {_substr_int_sql(column, 1)}, {_substr_int_sql(column, 4)}"
    return F.expr(
        f"if(`{column}` RLIKE r'{_US_TIME_PATTERN}', try_make_timestamp_ntz({date_sql}, {hour_sql}, 0, 0), NULL)"
    )


def parse_us_time(column: str, hour: str) -> Column:
    """Parse the full timestamp, given its `parse_us_hour` result in the column `hour`. Most jobs need only the hour."""
    seconds_sql = f"{_substr_int_sql(column, 15)} * 60 + {_substr_int_sql(column, 18)}"
    return F.expr(
        f"if(`{hour}` IS NULL, NULL, `{hour}` + cast({seconds_sql} AS INTERVAL SECOND))"
    )


def parse_area_id(column: str) -> Column:
    """Parse one to four digits as an integer, so `08` is area 8 and there are at most 10,000 areas."""
    return F.expr(
        f"if({column} RLIKE r'{_AREA_ID_PATTERN}', try_cast({column} AS int), NULL)"
    )
