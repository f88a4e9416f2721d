-- uses: city_forecast_archive, forecast_payload_validation
WITH editions AS (
    SELECT date_trunc('hour', time) AS target_hour, issued_at, payload_id, crit, rides
    FROM city_forecast_archive JOIN forecast_payload_validation USING (payload_id)
    WHERE rides IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payload_id, target_hour ORDER BY step) = 1
)
SELECT target_hour, count(*) AS versions, count(*) FILTER (crit != crit_before) AS bucket_changes,
       first(rides ORDER BY issued_at, payload_id) AS first_rides,
       last(rides ORDER BY issued_at, payload_id) AS last_rides, min(rides) AS min_rides, max(rides) AS max_rides
FROM (SELECT *, lag(crit) OVER (PARTITION BY target_hour ORDER BY issued_at, payload_id) AS crit_before FROM editions)
GROUP BY target_hour
