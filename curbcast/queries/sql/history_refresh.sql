-- uses: trip_year_replace as trips, weather_year_replace as weather_obs, both_histories
SELECT * FROM both_histories
