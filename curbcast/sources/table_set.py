"""Versioned Parquet tables with atomic multi-table commits.

Overwriting a folder in place exposes partial writes to readers, and loses the old rows if the job
fails. Instead, Spark writes every change to a new folder, and a small index file, created last, lists the
folders that make up each table:

    <root>/data/<write id>/part=<partition>/*.parquet
    <root>/index/<version>.json

Nothing is ever deleted; `unused_folders` lists what a retention policy may remove, and index files must
be kept. A table set supports one writer at a time and any number of concurrent readers.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, lit
from pyspark.sql.types import StructType

from curbcast.operators.combine import union_tables
from curbcast.sources.folders import Folder

_PARTITION_COLUMN = "part"

# Placeholder partition name for an unpartitioned table.
WHOLE_TABLE = "*"


def _index_name(version: int) -> str:
    return f"{version:012d}.json"


def _partition_name(partition: Column) -> Column:
    return coalesce(partition.cast("string"), lit("null"))


def collect_partition_names(df: DataFrame, partition: Column) -> list[str]:
    """Collect the distinct partition names in `df`, one per folder that writing it would create."""
    return [
        name for (name,) in df.select(_partition_name(partition)).distinct().collect()
    ]


def _union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    typed_columns = {column for df in tables.values() for column in df.dtypes}
    if len(typed_columns) != len(dict(typed_columns)):
        raise ValueError(f"tables {', '.join(tables)} disagree on the type of a column")
    return union_tables(tables, _PARTITION_COLUMN)


@dataclass
class Snapshot:
    """A view of the tables as of one version. `notes` holds metadata committed with them."""

    spark: SparkSession
    root: str
    version: int
    tables: dict[str, dict[str, Any]]
    notes: dict[str, Any]

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def partitions(self, table: str) -> list[str]:
        """Return a table's partition names in sorted order."""
        return sorted(self.tables[table]["folders"])

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        if table not in self:
            raise LookupError(f"no table {table} is stored in {self.root}")
        folders = self.tables[table]["folders"]
        selected = (
            folders.keys() if partitions is None else folders.keys() & set(partitions)
        )
        reader = self.spark.read.schema(
            StructType.fromJson(self.tables[table]["schema"])
        )
        return reader.parquet(
            *[f"{self.root}/{folders[name]}" for name in sorted(selected)]
        )


class Update(Snapshot):
    """The next, uncommitted version. It reads its own writes, which other readers can't see until commit."""

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite entire tables in one Spark job, so that shared stages run once.

        Columns with the same name must have the same type in every table.
        """
        written = self._write(_union_tables(tables))
        for table, df in tables.items():
            self._record(
                table, df, {WHOLE_TABLE: written[table]} if table in written else {}
            )

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Overwrite a single table. There are no restrictions on its column names."""
        folder = f"data/{uuid.uuid4().hex}/{_PARTITION_COLUMN}=all"
        df.write.parquet(f"{self.root}/{folder}")
        self._record(table, df, {WHOLE_TABLE: folder})

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition: Column,
        covering: Iterable[str] = (),
        order_by: Sequence[str] = (),
        compact: bool = False,
    ) -> None:
        """Overwrite the partitions present in `df`, leaving all others unchanged.

        Partitions listed in `covering` are replaced even if `df` has no rows for them. Sorting the files
        with `order_by` lets later filters on those columns skip most Parquet pages. `compact` adds a
        shuffle to write fewer, evenly sized files; without it, every task may write to every partition.
        """
        folders = self.tables[table]["folders"] if table in self else {}
        if WHOLE_TABLE in folders:
            raise ValueError(f"table {table} in {self.root} is not partitioned")
        output_df = df.withColumn(_PARTITION_COLUMN, _partition_name(partition))
        if compact:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        if order_by:
            output_df = output_df.sortWithinPartitions(_PARTITION_COLUMN, *order_by)
        written = self._write(output_df)
        unchanged = {name: folders[name] for name in folders.keys() - set(covering)}
        self._record(table, df, unchanged | written)

    def replace_partitions_together(
        self,
        tables: Mapping[str, DataFrame],
        partition: Column,
        covering: Sequence[str] = (),
    ) -> None:
        """Overwrite partitions of several tables in one Spark job. Column types must match, as for `replace`.

        Including `WHOLE_TABLE` in `covering` converts an unpartitioned table to a partitioned one.
        """
        folders = {
            table: self.tables[table]["folders"] if table in self else {}
            for table in tables
        }
        if WHOLE_TABLE not in covering and (
            unpartitioned := [
                table for table in tables if WHOLE_TABLE in folders[table]
            ]
        ):
            raise ValueError(
                f"table {unpartitioned[0]} in {self.root} is not partitioned"
            )
        written = self._write(
            _union_tables(tables).withColumn(
                _PARTITION_COLUMN,
                concat_ws("@", _PARTITION_COLUMN, _partition_name(partition)),
            )
        )
        for table, df in tables.items():
            prefix = f"{table}@"
            updated = {
                name.removeprefix(prefix): folder
                for name, folder in written.items()
                if name.startswith(prefix)
            }
            unchanged = {
                name: folder
                for name, folder in folders[table].items()
                if name not in covering
            }
            self._record(table, df, unchanged | updated)

    def drop(self, table: str) -> None:
        """Drop a table from this version if it exists."""
        self.tables.pop(table, None)

    def _write(self, df: DataFrame) -> dict[str, str]:
        target = f"data/{uuid.uuid4().hex}"
        df.write.partitionBy(_PARTITION_COLUMN).parquet(f"{self.root}/{target}")
        names = Folder(self.spark, self.root).names(f"{target}/{_PARTITION_COLUMN}=*")
        return {unquote(name.partition("=")[2]): f"{target}/{name}" for name in names}

    def _record(self, table: str, df: DataFrame, folders: dict[str, str]) -> None:
        self.tables[table] = {"schema": df.schema.jsonValue(), "folders": folders}


class TableSet:
    """A set of versioned tables stored under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._index = Folder(spark, f"{self.root}/index")

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Use a single snapshot for consistent reads across tables."""
        latest = self._latest_version()
        if not latest:
            return Snapshot(self.spark, self.root, version=0, tables={}, notes={})
        return Snapshot(
            self.spark,
            self.root,
            **json.loads(self._index.read_text(_index_name(latest))),
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, avoiding a full listing. Versions are consecutive from 1."""
        upper_bound = 1
        while self._index.has(_index_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self._index.has(_index_name(n)),
        )

    def read(self, table: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.snapshot().read(table)

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Stage changes and commit them atomically when the context exits without an error."""
        current = self.snapshot()
        update = Update(
            self.spark, self.root, current.version + 1, current.tables, current.notes
        )
        yield update
        index = {
            "version": update.version,
            "tables": update.tables,
            "notes": update.notes,
        }
        self._index.create_text(_index_name(update.version), json.dumps(index))

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite entire tables in a single commit."""
        with self.update() as update:
            update.replace(tables)

    def unused_folders(self) -> list[str]:
        """List data folders the latest version doesn't reference: superseded data and uncommitted writes."""
        referenced = {
            folder
            for table in self.snapshot().tables.values()
            for folder in table["folders"].values()
        }
        root = Folder(self.spark, self.root)
        existing = {
            f"data/{write_id}/{name}"
            for write_id in root.names("data/*")
            for name in root.names(
                f"data/{write_id}/{{{_PARTITION_COLUMN}=*,_temporary}}"
            )
        }
        return [f"{self.root}/{folder}" for folder in sorted(existing - referenced)]
