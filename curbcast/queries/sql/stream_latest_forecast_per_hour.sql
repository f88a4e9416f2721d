-- uses: city_forecast_archive, forecast_payload_validation
SELECT date_trunc('hour', time) AS target_hour, payload_id, step, issued_at, tdry, precip, rides, d_hr_cab
FROM city_forecast_archive JOIN forecast_payload_validation USING (payload_id)
QUALIFY row_number() OVER (PARTITION BY target_hour ORDER BY issued_at DESC, payload_id DESC, step) = 1
