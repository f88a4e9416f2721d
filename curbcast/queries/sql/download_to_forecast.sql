-- uses: trips_after_download as trips, weather_after_download as weather_obs, histories_and_forecasts
SELECT * FROM histories_and_forecasts
