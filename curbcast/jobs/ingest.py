"""Load source files into typed tables, and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from curbcast.plans.audits import filter_invalid_lines, summarize_files
from curbcast.plans.points import get_response_statuses
from curbcast.sources.csv_files import CsvFolder
from curbcast.sources.responses import STATUS_OK, decode_responses
from curbcast.sources.scratch import materialize
from curbcast.sources.table_set import TableSet

TYPED_TRIPS = "typed_trips"
TYPED_WEATHER = "typed_weather"
FILE_AUDIT = "file_audit"
QUARANTINED_LINES = "quarantined_lines"
RESPONSE_STATUS = "response_status"
QUARANTINED_RESPONSES = "quarantined_responses"

WEATHER_FIELDS = ("station", "date", "report", "tdry", "precip")


def ingest_trips(files: CsvFolder, store: TableSet) -> None:
    """Overwrite `typed_trips` with all data rows from the trip files."""
    store.replace({TYPED_TRIPS: files.read()})


def ingest_weather(files: CsvFolder, store: TableSet) -> None:
    """Overwrite `typed_weather` with the weather columns needed to build the history."""
    store.replace({TYPED_WEATHER: files.read().select("file_path", *WEATHER_FIELDS)})


def audit_files(validated_dfs: Sequence[DataFrame], store: TableSet) -> None:
    """Atomically overwrite `file_audit` and `quarantined_lines` from each dataset's `audits.validate_lines` output.

    Lines are parsed once. Only the validation results and the text of invalid lines are materialized.
    """
    validated_lines = reduce(DataFrame.unionByName, validated_dfs)
    invalid_line_text = expr("if(reason != '', line_text, NULL)")
    results_df = materialize(
        validated_lines.withColumn("line_text", invalid_line_text), "verdicts"
    )
    store.replace(
        {
            FILE_AUDIT: summarize_files(results_df),
            QUARANTINED_LINES: filter_invalid_lines(results_df),
        }
    )


def validate_responses(responses: DataFrame, store: TableSet) -> None:
    """Atomically overwrite `response_status` and `quarantined_responses`, parsing each response body once."""
    is_invalid = col("status") != STATUS_OK
    statuses = get_response_statuses(
        decode_responses(responses),
        "landed_at",
        when(is_invalid, col("body")).alias("body"),
    )
    results_df = materialize(statuses, "verdicts")
    store.replace(
        {
            RESPONSE_STATUS: results_df.drop("landed_at", "body"),
            QUARANTINED_RESPONSES: results_df.filter(is_invalid).select(
                "payload_id", "landed_at", "status", "body"
            ),
        }
    )
