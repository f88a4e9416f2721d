"""Compare tables as multisets of rows, with a tolerance for floating-point summation order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from curbcast.queries import sql


def run_statement(statement: str, folder: Path | str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in a folder."""
    with duckdb.connect(config={"memory_limit": "8GB"}) as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def run_sql(name: str, folder: Path | str) -> pa.Table:
    """Build the SQL for a named result and execute it with `run_statement`."""
    return run_statement(sql.build_statement(name), folder)


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_rows(table: pa.Table) -> pd.DataFrame:
    """Sort by non-float columns, then rounded floats. A small offset avoids rounding ties on monetary amounts."""
    pdf = table.to_pandas()
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = pdf.drop(columns=float_cols).join(
        (pdf[float_cols].astype(float) + 1.234e-7).round(5)
    )
    return pdf.loc[sort_keys.sort_values(list(sort_keys.columns)).index].reset_index(
        drop=True
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows. Null and NaN are not interchangeable."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    left = _sort_rows(actual)
    right = _sort_rows(expected)
    for field in actual.schema:
        name = field.name
        assert actual[name].null_count == expected[name].null_count, f"nulls in {name}"
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                left[name], right[name], rtol=1e-9, atol=1e-9, equal_nan=True
            )
        else:
            matches = (left[name] == right[name]) | (
                left[name].isna() & right[name].isna()
            )
        assert (
            matches.all()
        ), f"{name} differs:\n{left[~matches].head().to_string()}\n{right[~matches].head().to_string()}"
