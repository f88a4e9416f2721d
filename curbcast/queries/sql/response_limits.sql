-- uses: forecast_points
SELECT payload_id, min(day) AS day_min, max(day) AS day_max, min(trnd) AS trnd_min, max(trnd) AS trnd_max
FROM forecast_points
GROUP BY payload_id
