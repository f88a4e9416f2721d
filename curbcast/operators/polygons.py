"""Planar geometry on GeoJSON `MultiPolygon` shapes, implemented as joins on their edges and vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Decimal coordinates make point-on-edge tests exact. Products of their differences still fit in 38 digits.
COORDINATE = "decimal(17, 14)"


def _explode_rings(geometries: DataFrame) -> DataFrame:
    """Return one row per ring. Ring 0 is a polygon's exterior ring, and the others are holes."""
    polygons = f"from_json(geometry, 'coordinates array<array<array<array<{COORDINATE}>>>>').coordinates"
    return geometries.selectExpr(
        "shape", f"posexplode({polygons}) AS (polygon, rings)"
    ).selectExpr("shape", "polygon", "posexplode(rings) AS (ring, vertices)")


def _explode_edges(geometries: DataFrame) -> DataFrame:
    """Return one row per edge, with the x bounds of its ring."""
    next_vertices = "concat(slice(vertices, 2, size(vertices)), slice(vertices, 1, 1))"
    edge = "named_struct('x1', a[0], 'y1', a[1], 'x2', b[0], 'y2', b[1])"
    return (
        _explode_rings(geometries)
        .withColumn("xs", expr("transform(vertices, vertex -> vertex[0])"))
        .selectExpr("*", "array_min(xs) AS x_min", "array_max(xs) AS x_max")
        .selectExpr(
            "shape",
            "polygon",
            "ring",
            "x_min",
            "x_max",
            f"inline(zip_with(vertices, {next_vertices}, (a, b) -> {edge}))",
        )
    )


def locate_points(
    points: DataFrame, geometries: DataFrame, band_height: float = 0.002
) -> DataFrame:
    """Join each point to the `shape` of every polygon containing it, including boundaries and excluding holes.

    `points` has distinct rows with `x` and `y` of type `COORDINATE`; `geometries` has `shape` and `geometry`.

    Uses ray casting: a point is inside a ring if a ray from it crosses the ring an odd number of times. The ray
    is horizontal, so each point is only tested against edges in its own horizontal band, found by an equi-join.
    `band_height` only affects performance; a value near the typical edge length works best.
    """

    def band_sql(y_col: str) -> str:
        return f"floor(double({y_col}) / {band_height}D)"

    edges = _explode_edges(geometries).selectExpr(
        "*", f"explode(sequence({band_sql('y1')}, {band_sql('y2')})) AS band"
    )
    orientation = "sign((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1))"
    rings = (
        points.selectExpr("*", f"{band_sql('y')} AS band")
        .join(edges, "band")
        .filter(
            "x BETWEEN x_min AND x_max AND y BETWEEN least(y1, y2) AND greatest(y1, y2)"
        )
        .withColumn("side", expr(orientation))
        .groupBy(*points.columns, "shape", "polygon", "ring")
        .agg(
            expr(
                "any(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS touches"
            ),
            expr(
                "count_if((y1 > y) != (y2 > y) AND side = sign(y2 - y1)) % 2 = 1 AS within"
            ),
        )
    )
    return (
        rings.groupBy(*points.columns, "shape", "polygon")
        .agg(
            expr(
                "any(touches) OR (any(within AND ring = 0) AND NOT any(within AND ring > 0)) AS holds"
            )
        )
        .filter("holds")
        .select(*points.columns, "shape")
    )


def find_adjacent_shapes(geometries: DataFrame) -> DataFrame:
    """Return the (`shape`, `neighbour`) pairs that share at least two distinct vertices, in both directions."""
    vertices = (
        _explode_rings(geometries)
        .selectExpr("shape", "explode(vertices) AS vertex")
        .distinct()
    )
    return (
        vertices.join(vertices.withColumnRenamed("shape", "neighbour"), "vertex")
        .filter("shape != neighbour")
        .groupBy("shape", "neighbour")
        .count()
        .filter("count >= 2")
        .drop("count")
    )
