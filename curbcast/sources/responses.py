"""Read, parse and validate raw weather service responses.

A responses table has the columns `payload_id`, `landed_at` and `body`. A valid body looks like

    {"timezone_offset": -21600,
     "current": {"dt": 1579529820, "temp": 31.0},
     "hourly": [{...}, {"dt": 1579532400, "temp": 25.0, "rain": {"1h": 0.3}}, ...]}

where `current` replaces the first hourly entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, isnotnull, regexp_replace, when

from curbcast.functions.clock import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS
from curbcast.functions.parsing import prevent_inlining
from curbcast.sources.inputs import MAX_BATCH_BYTES

STATUS_OK = "ok"

_POINT_SCHEMA = "struct<dt: bigint, temp: double, rain: struct<`1h`: double>>"
RESPONSE_FIELDS = (
    f"timezone_offset: bigint, current: {_POINT_SCHEMA}, hourly: array<{_POINT_SCHEMA}>"
)

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "misfit",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Matches the contents of a valid JSON string, excluding the enclosing quotes.
_JSON_STRING_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'

_IN_TIMESTAMP_RANGE = f"BETWEEN {MIN_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS}"


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses from a folder with one `.json` file per response."""
    return _load_response_files(spark.read, folder)


def stream_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream responses from a folder with one `.json` file per response. Files must be written atomically."""
    return _load_response_files(
        spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES), folder
    )


def _load_response_files(reader, folder: str) -> DataFrame:
    files = reader.text(
        folder, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files.selectExpr(
        "xxhash64(regexp_replace(_metadata.file_path, '^[^/]*/+', '')) AS payload_id",
        "convert_timezone('UTC', _metadata.file_modification_time) AS landed_at",
        "value AS body",
    )


def _parse_integer_sql(json_expr: str) -> str:
    """Build SQL that parses an integer, mapping 64-bit overflow to a sentinel outside the timestamp range."""
    return f"if({json_expr} RLIKE '^-?[0-9]+$', coalesce(try_cast({json_expr} AS bigint), {2**62}), NULL)"


def _parse_object_sql(json_expr: str, keys: str, alias: str, fields: str) -> str:
    """Build SQL for a struct of `fields`, which may reference raw JSON as `<alias>.<key>`. Null for non-objects."""
    schema = ", ".join(f"{key} string" for key in keys.split())
    parsed = f"array(from_json({json_expr}, '{schema}'))"
    return f"if(startswith({json_expr}, '{{'), transform({parsed}, {alias} -> struct({fields}))[0], NULL)"


def _parse_point_sql(json_expr: str) -> str:
    rain = (
        "struct(try_cast(from_json(part.rain, '`1h` string').`1h` AS double) AS `1h`)"
    )
    fields = f"{_parse_integer_sql('part.dt')} AS dt, try_cast(part.temp AS double) AS temp, {rain} AS rain"
    return _parse_object_sql(json_expr, "dt temp rain", "part", fields)


def _parse_response_sql(json_expr: str) -> str:
    hourly = f"transform(from_json(whole.hourly, 'array<string>'), entry -> {_parse_point_sql('entry')})"
    fields = f"""{_parse_integer_sql("whole.timezone_offset")} AS timezone_offset, {_parse_point_sql("whole.current")} AS current,
                 if(startswith(whole.hourly, '['), {hourly}, NULL) AS hourly, {_parse_integer_sql("whole.seal")} AS seal"""
    return _parse_object_sql(
        json_expr, "timezone_offset current hourly seal", "whole", fields
    )


def _with_document(responses: DataFrame) -> DataFrame:
    """Parse `body` into a `document` column, with null for any field of the wrong type.

    `document` is null unless the body is exactly one JSON object. Spark's parsers ignore trailing content after
    the first value, so the body is wrapped in an array whose second item must be a sentinel holding the body's hash.

    A body that matches the schema is parsed in a single typed pass. That parser can't recover from a type
    mismatch, so the few remaining bodies fall back to parsing raw JSON one nesting level at a time. Their string
    values are emptied first, so that quoted content isn't mistaken for a number, object or array. In both cases
    a duplicate key takes its last value.
    """
    wrapped_json = expr(
        """concat('{"items": [', body, ', {"seal": ', xxhash64(body), '}]}')"""
    )
    typed_result = from_json(
        wrapped_json,
        f"items array<struct<{RESPONSE_FIELDS}, seal: bigint>>, misfit string",
        _STRICT_JSON_OPTIONS,
    )
    sanitized_json = regexp_replace(
        wrapped_json,
        rf'("{_JSON_STRING_PATTERN}"\s*+:)|("){_JSON_STRING_PATTERN}"',
        "$1$2$2",
    )
    fallback_result = when(
        isnotnull("typed.misfit"),
        from_json(
            sanitized_json, "items array<string>, misfit string", _STRICT_JSON_OPTIONS
        ),
    )
    items_sql = f"""CASE WHEN typed.misfit IS NULL THEN typed.items
                     WHEN loose.misfit IS NULL THEN transform(loose.items, item -> {_parse_response_sql("item")}) END"""
    return (
        responses.withColumn("typed", prevent_inlining(typed_result))
        .withColumn("loose", prevent_inlining(fallback_result))
        .withColumn("items", prevent_inlining(expr(items_sql)))
        .selectExpr(
            *responses.columns,
            "if(get(items, 1).seal = xxhash64(body), get(items, 0), NULL) AS document",
        )
    )


def unvalidated_issue_time() -> Column:
    """Extract `issued` without decoding the points. The result is only meaningful for valid responses."""
    return expr(
        "try_cast(from_json(from_json(body, 'current string').current, 'dt string').dt AS bigint)"
    )


_POINTS_SQL = """
    transform(
        concat(array(document.current), slice(document.hourly, 2, array_size(document.hourly))),
        (entry, position) -> struct(
            entry.dt AS dt, position AS position, entry.temp AS tdry,
            if(abs(entry.rain.`1h`) < double('Infinity'), entry.rain.`1h`, 0D) AS precip))
"""
_STATUS_SQL = f"""
    CASE WHEN document IS NULL THEN 'unreadable'
         WHEN document.timezone_offset IS NULL OR document.current IS NULL OR document.hourly IS NULL
         THEN 'incomplete'
         WHEN forall(points, point -> abs(point.tdry) < double('Infinity') AND point.dt {_IN_TIMESTAMP_RANGE}
                                      AND double(point.dt) + document.timezone_offset {_IN_TIMESTAMP_RANGE})
         THEN '{STATUS_OK}'
         ELSE 'bad_point' END
"""


def decode_responses(responses: DataFrame) -> DataFrame:
    """Add `status` to every response, plus `issued` (epoch seconds), `utc_offset` and `points` for valid ones.

    The status is `unreadable` unless the body is one complete JSON object, `incomplete` if one of its
    three top-level fields is missing or of the wrong type, `bad_point` if a point lacks an integer time within
    the timestamp range or a numeric temperature, and otherwise `ok`. Each point has `dt`, `position`, `tdry`
    and `precip`; `current` is at position 0.
    """
    return (
        _with_document(responses)
        .withColumn("points", prevent_inlining(expr(_POINTS_SQL)))
        .withColumn("status", prevent_inlining(expr(_STATUS_SQL)))
        .selectExpr(
            *responses.columns,
            "status",
            f"if(status = '{STATUS_OK}', points[0].dt, NULL) AS issued",
            "document.timezone_offset AS utc_offset",
            f"if(status = '{STATUS_OK}', points, NULL) AS points",
        )
    )
