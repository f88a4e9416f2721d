-- uses: trip_csv_ingest as trips, weather_csv_ingest as weather_obs, forecast_publish
SELECT * FROM forecast_publish
