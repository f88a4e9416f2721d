-- uses: forecast_points, city_candidates
SELECT p.*, arg_min(c, (abs(c.crit - p.crit), c.crit)) AS bucket
FROM forecast_points p LEFT JOIN city_candidates c ON c.payload_id = p.payload_id
GROUP BY ALL
