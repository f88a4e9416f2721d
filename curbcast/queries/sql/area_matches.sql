-- uses: forecast_points, area_candidates
WITH areas AS (
    SELECT payload_id, unnest(generate_series(min(area), max(area)))::INT AS area
    FROM area_candidates
    GROUP BY payload_id
), offered AS (
    SELECT payload_id, area, list(crit ORDER BY crit) AS crits FROM area_candidates GROUP BY ALL
), wanted AS (
    SELECT payload_id, list(crit ORDER BY step) AS point_crits FROM forecast_points GROUP BY ALL
), nearest AS MATERIALIZED (
    SELECT payload_id, area, step, crits[list_position(gaps, list_min(gaps))] AS crit
    FROM (
        SELECT *, list_transform(crits, lambda crit: abs(crit - point_crit)) AS gaps
        FROM (
            SELECT payload_id, area, crits, unnest(point_crits) AS point_crit,
                   generate_subscripts(point_crits, 1) - 1 AS step
            FROM areas JOIN wanted USING (payload_id) LEFT JOIN offered USING (payload_id, area)
        )
    )
), shortest AS (
    SELECT * FROM area_candidates
    QUALIFY row_number() OVER (PARTITION BY payload_id, area, crit ORDER BY length(comm_pick)) = 1
)
SELECT p.*, n.area AS comm_pick, c AS bucket
FROM nearest n
JOIN forecast_points p ON p.payload_id = n.payload_id AND p.step = n.step
LEFT JOIN shortest c ON c.payload_id = n.payload_id AND c.area = n.area AND c.crit = n.crit
