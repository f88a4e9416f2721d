-- Every edge of every ring of the outlines. Ring 1 of a polygon is its outside.
WITH polygons AS (
    SELECT area_numbe, unnest(parts) AS rings, generate_subscripts(parts, 1) AS polygon
    FROM (SELECT area_numbe, json_extract(geometry, '$.coordinates')::DOUBLE[][][][] AS parts FROM area_boundaries)
), listed_rings AS (
    SELECT area_numbe, polygon, unnest(rings) AS vertices, generate_subscripts(rings, 1) AS ring FROM polygons
)
SELECT area_numbe, polygon, ring, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM (SELECT *, unnest(vertices[:-2]) AS a, unnest(vertices[2:]) AS b FROM listed_rings)
