-- uses: area_edges
WITH missing AS (
    SELECT id, pick_lat, pick_lon,
           CASE WHEN regexp_full_match(pick_lon, ' *[+-]?[0-9.]+ *') THEN try_cast(pick_lon AS DOUBLE) END AS x,
           CASE WHEN regexp_full_match(pick_lat, ' *[+-]?[0-9.]+ *') THEN try_cast(pick_lat AS DOUBLE) END AS y
    FROM trips
    WHERE comm_pick IS NULL
), per_ring AS (
    SELECT x, y, area_numbe, polygon, ring,
           count(*) FILTER ((y1 > y) != (y2 > y) AND x < x1 + (y - y1) / (y2 - y1) * (x2 - x1)) % 2 = 1 AS inside,
           bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND (x - x1) * (x - x2) <= 0) AS touches
    FROM (SELECT DISTINCT x, y FROM missing) JOIN area_edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY x, y, area_numbe, polygon, ring
), per_polygon AS (
    SELECT x, y, area_numbe FROM per_ring
    GROUP BY x, y, area_numbe, polygon
    HAVING bool_or(touches) OR max(ring) FILTER (inside) = 1
)
SELECT id, pick_lat, pick_lon,
       CASE WHEN x + y IS NULL THEN 'no_point' WHEN comm_pick IS NULL THEN 'outside' ELSE 'found' END AS status,
       comm_pick
FROM missing
LEFT JOIN (SELECT x, y, arg_min(area_numbe, area_numbe::INT) AS comm_pick FROM per_polygon GROUP BY ALL) USING (x, y)
