"""Spark session setup and concurrency helpers for the jobs. The library works with any session."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Late data is always accepted, so streaming state never expires. RocksDB keeps it on disk and off the heap, and
# changelog checkpointing uploads only each micro-batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A task writing trips to a few year partitions keeps one writer open per partition, which avoids a sort.
_FILE_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

# Trip rows are mostly hexadecimal IDs, which Snappy can't compress. Parquet's default 1 MB dictionary fills up at
# 8,000 cabs, after which cab IDs would fall back to plain encoding.
TRIP_FILE_SETTINGS = {
    **_FILE_WRITER_SETTINGS,
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.dictionary.page.size": str(32 * 1024**2),
}

DEFAULT_SETTINGS = {
    **STATE_SETTINGS,
    **_FILE_WRITER_SETTINGS,
    # Capturing the Python call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Many stages recur across jobs and micro-batches. These two settings let Spark reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def create_session(
    app_name: str = "curbcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and partition settings come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in a single JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles AQE won't coalesce: the configured value, or one based on core count."""
    configured = spark.conf.get(SHUFFLE_PARTITIONS, None)
    num_cores = spark.sparkContext.defaultParallelism
    if configured:
        return int(configured)
    return (
        num_cores
        if is_local_mode(spark)
        else max(num_cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Create a separate session for stateful streaming, with the settings of `spark` and defaults for unset keys."""
    session = spark.newSession()
    defaults = {
        **STATE_SETTINGS,
        SHUFFLE_PARTITIONS: str(get_fixed_partition_count(spark)),
    }
    for key, value in (defaults | spark.conf.getAll).items():
        if key in defaults or session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so small Spark jobs can use the cores that large jobs leave idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
