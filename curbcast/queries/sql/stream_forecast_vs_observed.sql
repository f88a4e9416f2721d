-- uses: forecast_points, weather_binned
SELECT payload_id, step, lead_hours, p.tdry AS forecast_tdry, p.precip AS forecast_precip,
       date, w.tdry AS observed_tdry, w.precip AS observed_precip
FROM forecast_points p JOIN weather_binned w ON w.timernd = date_trunc('hour', p.time)
