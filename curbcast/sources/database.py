"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbcast.session import is_local_mode
from curbcast.sources.scratch import create_scratch_folder

SETTINGS_PREFIX = "spark.curbcast.jdbc."

_READ_DEFAULTS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}
_WRITE_DEFAULTS = {"numPartitions": "8", "batchsize": "10000"}
_WRITE_ATTEMPTS = 3

# JDBC shifts timestamps by the JVM's time zone, so `timestamp_ntz` values are transferred as strings.
_TIMESTAMP_TEXT_TYPE = "VARCHAR(32)"


def _get_timestamp_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]


@dataclass(frozen=True)
class Database:
    """A database connection configured with Spark JDBC options such as `url`, `user` and `password`."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Return the database configured by `spark.curbcast.jdbc.<option>`, or None if `url` is not set."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, options) if "url" in options else None

    @classmethod
    def in_memory(cls, spark: SparkSession) -> Database:
        """Create an empty in-memory Derby database in a local session's JVM, for experimentation."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        log_path = urlparse(create_scratch_folder(spark, "derby")).path + "/derby.log"
        spark._jvm.java.lang.System.getProperties().putIfAbsent(
            "derby.stream.error.file", log_path
        )
        return cls(
            spark, {"url": f"jdbc:derby:memory:curbcast{uuid.uuid4().hex};create=true"}
        )

    def read(
        self, table: str, partitioning: tuple[str, range] | None = None
    ) -> DataFrame:
        """Read a table using the schema reported by the database. Filters are pushed down.

        `partitioning` is an integer column and its expected range, with one partition per value.
        Rows outside that range are still read.
        """
        options = {}
        if partitioning:
            column, values = partitioning
            bounds = {
                "lowerBound": values.start,
                "upperBound": values.stop,
                "numPartitions": len(values),
            }
            options = {"partitionColumn": column, **bounds}
        df = self._scan(table, options)
        if timestamp_cols := _get_timestamp_columns(df):
            text_df = self._scan(
                f"(SELECT {self._select_list(df, _TIMESTAMP_TEXT_TYPE)} FROM {table}) as_text",
                options,
            )
            df = text_df.withColumns(
                {name: col(name).cast("timestamp_ntz") for name in timestamp_cols}
            )
        return df

    def create_missing(self, tables: Mapping[str, DataFrame]) -> None:
        """Create each missing table as an empty table with its DataFrame's schema."""
        for table, df in tables.items():
            self._write(table, df.limit(0), "ignore")

    def replace_rows(self, table: str, df: DataFrame, **options: str) -> None:
        """Truncate and reload a table, preserving its definition, grants and indexes. Create it if missing.

        `df` should already be materialized, so the table is incomplete only during the load.
        Losing an executor just after it commits causes duplicate rows. A row count check detects this,
        and the load is retried.
        """
        expected_count = df.count()
        for _ in range(_WRITE_ATTEMPTS):
            self._write(table, df, "overwrite", truncate="true", **options)
            if (
                self.read(f"(SELECT COUNT(*) AS n FROM {table}) counted").first()[0]
                == expected_count
            ):
                return
        raise RuntimeError(
            f"table {table} does not hold the {expected_count} rows that were written to it"
        )

    def replace_together(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically replace the rows of several tables, preserving their definitions. Missing tables are created.

        Spark tasks can't share a transaction, so they write to staging tables, which the database then copies
        into the targets in a single transaction.
        """
        self.create_missing(tables)
        statements, staging_tables = [], []
        try:
            for table, df in tables.items():
                staging_table, timestamp_cols = (
                    f"{table}_{uuid.uuid4().hex[:12]}",
                    _get_timestamp_columns(df),
                )
                type_options = (
                    {
                        "createTableColumnTypes": ", ".join(
                            f"{name} {_TIMESTAMP_TEXT_TYPE}" for name in timestamp_cols
                        )
                    }
                    if timestamp_cols
                    else {}
                )
                staging_df = df.withColumns(
                    {name: col(name).cast("string") for name in timestamp_cols}
                )
                self._write(staging_table, staging_df.limit(0), "error", **type_options)
                staging_tables.append(staging_table)
                self.replace_rows(staging_table, staging_df, **type_options)
                column_name_map = {
                    name.lower(): name for name in self._scan(table, {}).columns
                }
                target_cols = ", ".join(
                    self._quoted(column_name_map.get(name.lower(), name))
                    for name in df.columns
                )
                select_list = self._select_list(df, "TIMESTAMP")
                statements += [
                    f"DELETE FROM {table}",
                    f"INSERT INTO {table} ({target_cols}) SELECT {select_list} FROM {staging_table}",
                ]
            self._commit(statements)
        finally:
            self._commit(
                [f"DROP TABLE {staging_table}" for staging_table in staging_tables]
            )

    def _scan(self, source: str, options: Mapping[str, object]) -> DataFrame:
        options = {**_READ_DEFAULTS, **self.options, **options, "dbtable": source}
        return self.spark.read.format("jdbc").options(**options).load()

    def _write(self, table: str, df: DataFrame, mode: str, **options: str) -> None:
        options = {**_WRITE_DEFAULTS, **self.options, **options, "dbtable": table}
        df.write.format("jdbc").options(**options).mode(mode).save()

    def _quoted(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        ).quoteIdentifier(column)

    def _select_list(self, df: DataFrame, timestamp_type: str) -> str:
        """Build a SQL select list for `df`, casting timestamp columns to `timestamp_type`."""
        columns = map(self._quoted, df.columns)
        timestamp_cols = list(map(self._quoted, _get_timestamp_columns(df)))
        return ", ".join(
            (
                f"CAST({name} AS {timestamp_type}) AS {name}"
                if name in timestamp_cols
                else name
            )
            for name in columns
        )

    def _commit(self, statements: Sequence[str]) -> None:
        """Run statements in one transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(
            self.options["url"], properties
        )
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
