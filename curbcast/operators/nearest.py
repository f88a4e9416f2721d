"""Nearest as-of joins: match each left row to the right row with the closest key in either direction.

Both joins avoid a cross join and break ties in favour of the lower key.

* `nearest_join` handles two tables of any size and skew.
* `nearest_per_group` handles a right side made of many short series over a known key range, when each
  left row needs a match from every series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, expr, lag, lead, lit, struct

from curbcast.operators.combine import join_null_safe
from curbcast.sources.scratch import materialize_lookup, materialize


def _fill_forward_and_backward(
    df: DataFrame, partition_cols: Sequence[str], order_col: str, until: int
) -> DataFrame:
    """Forward-fill `below` and backward-fill `above`, using window frames that end at row offset `until`."""
    window = Window.partitionBy(*partition_cols).rowsBetween(
        Window.unboundedPreceding, until
    )
    return df.withColumns(
        {
            "below": F.last("below", ignorenulls=True).over(
                window.orderBy(asc(order_col))
            ),
            "above": F.last("above", ignorenulls=True).over(
                window.orderBy(desc(order_col))
            ),
        }
    )


def with_neighbours(
    df: DataFrame, on: str, value_col: str, cell: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add `below` and `above`: the nearest non-null `value_col` at or before, and at or after, each row.

    `df` must have one row per `by` and `on`, and is scanned twice. `cell` buckets `on` into ranges and must be
    non-decreasing in `on`. Each cell is sorted independently; only its first and last non-null values enter the
    group-wide window, which propagates them across empty cells.
    """
    df = df.withColumn("_cell", cell)
    bounds = df.groupBy(*by, "_cell").agg(
        expr(
            f"max_by(`{value_col}`, `{on}`) FILTER (WHERE `{value_col}` IS NOT NULL) AS below"
        ),
        expr(
            f"min_by(`{value_col}`, `{on}`) FILTER (WHERE `{value_col}` IS NOT NULL) AS above"
        ),
    )
    cross_cell = _fill_forward_and_backward(
        bounds, by, "_cell", until=-1
    ).withColumnsRenamed({"below": "_before", "above": "_after"})
    seeded = df.withColumns({"below": col(value_col), "above": col(value_col)})
    within_cell = _fill_forward_and_backward(
        seeded, [*by, "_cell"], on, until=Window.currentRow
    )
    return (
        join_null_safe(within_cell, cross_cell, [*by, "_cell"])
        .withColumns(
            {
                "below": coalesce("below", "_before"),
                "above": coalesce("above", "_after"),
            }
        )
        .drop("_cell", "_before", "_after")
    )


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    cell: Callable[[Column], Column],
    by: Sequence[str] = (),
    prefer: Sequence[Column | str] = (),
) -> DataFrame:
    """Left-join each row to the non-key columns of the right row with equal `by` and the nearest `on`.

    `on` is numeric or temporal; `cell` buckets it as in `with_neighbours`. Right rows are deduplicated by key,
    keeping the first when ordered by `prefer`, then by the non-key columns. Left rows with no match or a null
    key are kept with nulls.

    Both sides are first reduced to their distinct keys, so a hot key costs one row. The matches are joined
    back to the left rows with an equi-join, which needs no shuffle if there are few keys.
    """
    keys = [*by, on]
    value_cols = [column for column in right.columns if column not in keys]
    candidate = struct(
        struct(*prefer).alias("rank"),
        col(on).alias("key"),
        struct(*value_cols).alias("row"),
    )
    right_deduped = (
        right.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.min(candidate).dropFields("rank").alias("_anchor"))
    )
    left_keys = (
        left.dropna(subset=keys)
        .select(*keys)
        .distinct()
        .withColumn("_wanted", lit(True))
    )
    all_keys = materialize(left_keys.join(right_deduped, keys, "full"), "nearest-keys")

    # Differences of 32-bit floats are exact only in 64 bits.
    key_expr = f"double(`{on}`)" if dict(all_keys.dtypes)[on] == "float" else f"`{on}`"
    is_lower_nearest = (
        f"above IS NULL OR {key_expr} - below.key <= above.key - {key_expr}"
    )
    matches = (
        with_neighbours(all_keys, on, "_anchor", cell(col(on)), by)
        .filter("_wanted")
        .select(*keys, expr(f"if({is_lower_nearest}, below.row, above.row) AS _match"))
        .select(*keys, "_match.*")
    )
    return left.join(
        materialize_lookup(matches, "nearest-matches"), keys, "left"
    ).select(*left.columns, *value_cols)


@dataclass(frozen=True)
class KeyGrid:
    """Cells of equal `width`, numbered `first` to `last`. Out-of-range keys are clamped to the outer cells."""

    width: float
    first: int
    last: int

    def cell(self, key_col: str) -> str:
        """Return the SQL expression for the cell index of `key_col`."""
        return f"int(least(greatest(floor(`{key_col}` / {self.width}D), {self.first}), {self.last}))"


def nearest_per_group(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    grid: KeyGrid,
    by: Sequence[str],
    per: Sequence[str] = (),
    prefer: Sequence[Column | str] = (),
    empty_groups: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join each left row to the nearest right row in every `per` group with matching `by` values.

    Each `by` and `per` group on the right is sorted in a single task, so groups must be of bounded size. Right
    rows are deduplicated by key, keeping the first by `prefer`. A row's previous and next keys bound the range
    it can match, so it is exploded across the grid cells between them. The left side then needs a single
    equi-join on its cell, and is neither sorted nor exploded beforehand.

    `empty_groups` lists `by` and `per` values without right rows. Left rows are joined to these with nulls.
    """
    series_window = Window.partitionBy(*by, *per).orderBy(right_on, *prefer)
    first_cell = f"if(_below IS NULL, {grid.first}, {grid.cell('_below')})"
    last_cell = f"if(_above IS NULL, {grid.last}, {grid.cell('_above')})"
    candidates = (
        right.dropna(subset=[right_on])
        .withColumn("_below", lag(right_on).over(series_window))
        .filter(f"_below IS NULL OR _below < `{right_on}`")
        .withColumn("_above", lead(right_on).over(series_window))
    )
    if empty_groups is not None:
        candidates = candidates.unionByName(empty_groups, allowMissingColumns=True)
    cells = expr(f"explode(sequence({first_cell}, {last_cell}))")
    exploded_df = candidates.withColumn("_cell", cells).withColumnsRenamed(
        {key: f"_right_{key}" for key in by}
    )
    conditions = [
        *[f"`{key}` = `_right_{key}`" for key in by],
        f"{grid.cell(left_on)} = _cell",
        f"`{left_on}` IS NOT NULL",
        f"(_below IS NULL OR `{right_on}` - `{left_on}` < `{left_on}` - _below)",
        f"(_above IS NULL OR `{left_on}` - `{right_on}` <= _above - `{left_on}`)",
    ]
    joined_df = left.join(exploded_df, expr(" AND ".join(conditions)), how)
    return joined_df.drop("_below", "_above", "_cell", *[f"_right_{key}" for key in by])
