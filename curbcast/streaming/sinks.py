"""Helpers for starting streaming queries and writing to tables with exactly-once semantics.

Every query takes a trigger `interval` such as `"15 minutes"`. With `None` it processes all available data and
stops. The checkpoint is stored next to the output table, so restarting on the same folder resumes the query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbcast.sources.scratch import short_lived_tables
from curbcast.sources.table_set import TableSet, Update


def start(writer: DataStreamWriter, root: str, interval: str | None) -> StreamingQuery:
    """Start a streaming query with its checkpoint under `root`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{root}/checkpoint")
        .start()
    )


def appended_rows_path(root: str) -> str:
    """Return the output path of `append_rows`. `spark.read.parquet` sees only its committed batches."""
    return f"{root}/rows"


def append_rows(stream: DataFrame, root: str, interval: str | None) -> StreamingQuery:
    """Append a stream to a Parquet table, writing each micro-batch exactly once."""
    writer = stream.writeStream.format("parquet").option(
        "path", appended_rows_path(root)
    )
    return start(writer, root, interval)


def merge_batches(
    stream: DataFrame,
    store: TableSet,
    reduce_fn: Callable[[DataFrame], DataFrame],
    merge_fn: Callable[[Update, DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Apply `reduce_fn` once per micro-batch, then merge the result into `store` with `merge_fn` in a single commit.

    All state lives in the tables. The batch ID is committed with them, so a batch that Spark replays after a
    restart is skipped. Batch IDs are specific to a checkpoint, so writes from any other checkpoint are rejected.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        metadata = store.snapshot().notes
        if metadata.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"the tables in {store.root} were built under another checkpoint"
            )
        if batch_id > metadata.get("batch_id", -1):
            with short_lived_tables(
                store.spark, "batch"
            ) as materialize, store.update() as update:
                merge_fn(update, materialize(reduce_fn(batch)))
                update.notes.update(stream_id=stream_id, batch_id=batch_id)

    return start(stream.writeStream.foreachBatch(process_batch), store.root, interval)
