-- uses: area_forecast_archive
SELECT *, unnest(['d_mile', 'd_min', 'd_ride', 'rides']) AS metric, unnest([d_mile, d_min, d_ride, rides]) AS value
FROM area_forecast_archive
