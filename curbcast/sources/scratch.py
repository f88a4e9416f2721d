"""Scratch storage in the shared folder configured by `spark.checkpoint.dir`.

Intermediate results are written there as Parquet, so they survive executor loss.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from curbcast.session import is_local_mode
from curbcast.sources.folders import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# This much uncompressed data produces a hash table of roughly 100-200 MB.
MAX_BROADCAST_BYTES = 64_000_000
_CELL_BYTES = 8


def _scratch_root(spark: SparkSession) -> Folder:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        root = tempfile.gettempdir()
    return Folder(spark, root)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder accessible to all executors. It is deleted when the application exits."""
    return _scratch_root(spark).create_temporary(f"curbcast-{label}")


def _write_and_reload(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as Parquet for reuse. This truncates lineage and gives the planner size statistics."""
    return _write_and_reload(
        rows.sparkSession,
        rows,
        f"{create_scratch_folder(rows.sparkSession, label)}/rows",
    )


@contextmanager
def short_lived_tables(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a scoped `materialize` function for a loop or micro-batch. Its tables are deleted when the context exits."""
    table_ids = count()
    with _scratch_root(spark).temporary(f"curbcast-{label}") as folder:
        yield lambda rows: _write_and_reload(spark, rows, f"{folder}/{next(table_ids)}")


def _variable_width_bytes(df: DataFrame, field: StructField) -> Column | None:
    """Estimate a value's variable-length bytes, or None for fixed-width types. Nested types use their string form."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        return octet_length(df[field.name])
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return octet_length(df[field.name].cast("string")) * 3
    return None


def is_broadcastable(df: DataFrame) -> bool:
    """Measure a materialized DataFrame and return whether it is small enough to broadcast."""
    if df.isLocal():
        return True
    size_aggs = [
        F.sum(size)
        for field in df.schema
        if (size := _variable_width_bytes(df, field)) is not None
    ]
    row_count, *sizes = df.agg(F.count("*"), *size_aggs).first()
    return (
        row_count * len(df.columns) * _CELL_BYTES + sum(size or 0 for size in sizes)
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a join hint to a materialized DataFrame based on its measured size.

    A small table is broadcast to avoid shuffling the other side. A large one uses a sort-merge join regardless
    of its compressed file size, and adaptive query execution handles skewed keys.
    """
    return broadcast(df) if is_broadcastable(df) else df.hint("merge")


def materialize_lookup(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the typically small side of a join, so that the join strategy is based on its actual size."""
    return broadcast_if_small(materialize(rows, label))
