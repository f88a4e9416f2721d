"""Measure the shuffle bytes written by an action in a local Spark session."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def _get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    sizes = {}
    for local_dir in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total size in bytes of the new shuffle files left on disk."""
    existing_files = _get_shuffle_file_sizes(spark)
    action()
    return sum(
        size
        for path, size in _get_shuffle_file_sizes(spark).items()
        if path not in existing_files
    )
