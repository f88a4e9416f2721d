"""Compact hashes of wide rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def row_digest(df: DataFrame) -> Column:
    """Hash each row with SHA-256, reducing its shuffle or state size from several hundred bytes to 32.

    Equal rows have equal digests. As in SQL grouping, nulls compare equal and -0.0 equals 0.0, while
    case and whitespace are significant.
    """
    fields = [
        (
            f"`{name}` + {dtype}(0) AS `{name}`"
            if dtype in ("float", "double")
            else f"`{name}`"
        )
        for name, dtype in sorted(df.dtypes)
    ]
    return expr(f"unhex(sha2(to_json(struct({', '.join(fields)})), 256))")
