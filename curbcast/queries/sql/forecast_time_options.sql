-- uses: forecast_points
SELECT payload_id, step, time, CASE WHEN step = 0 THEN 'now' ELSE strftime(time, '%a %-I %p') END AS label,
       strftime(time, '%A, %-I %p') AS long_label
FROM forecast_points
