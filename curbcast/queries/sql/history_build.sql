-- uses: trip_csv_ingest as trips, weather_csv_ingest as weather_obs, both_histories
SELECT * FROM both_histories
