"""Tests that streaming deduplication shuffles compressed blocks and emits each distinct row once."""

from __future__ import annotations

from curbcast.sources.inputs import Inputs
from curbcast.streaming.distinct import deduplicate_stream
from curbcast.streaming.sinks import append_rows, appended_rows_path
from curbcast.streaming.trips import deduplicate_trips
from tests.compare import assert_same_rows
from tests.samples import make_arrow_table, append_input_file, make_wide_trips
from tests.shuffles import measure_shuffle_bytes


def test_shuffle_bytes_per_trip_are_below_taxi_id_size(spark, tmp_path):
    rows = make_wide_trips(20_000)
    output_dir = str(tmp_path / "distinct")
    append_input_file(tmp_path, "trips", rows)
    stream = Inputs(spark, str(tmp_path)).stream("trips")
    assert measure_shuffle_bytes(
        spark, lambda: deduplicate_trips(stream, output_dir).awaitTermination()
    ) < 128 * len(rows)
    assert_same_rows(
        spark.read.parquet(appended_rows_path(output_dir)),
        make_arrow_table("trips", rows),
    )


def test_deduplicates_repeated_and_overlapping_blocks_within_and_across_batches(
    spark, tmp_path, with_setting
):
    with_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    rows = make_wide_trips(60)
    output_dir = str(tmp_path / "distinct")
    for batch_files in (
        [rows[:30], rows[:30], rows[5:35], []],
        [rows[:30], rows[::-1]],
    ):
        for file_rows in batch_files:
            append_input_file(tmp_path, "trips", file_rows)
        deduplicated_df = deduplicate_stream(
            Inputs(spark, str(tmp_path)).stream("trips"), block_bytes=1
        )
        append_rows(deduplicated_df, output_dir, interval=None).awaitTermination()
    assert_same_rows(
        spark.read.parquet(appended_rows_path(output_dir)),
        make_arrow_table("trips", rows),
    )
