-- uses: hourly_city_metrics, weather_binned
SELECT h.*, w.* EXCLUDE (timernd)
FROM hourly_city_metrics h JOIN weather_binned w ON w.timernd = h.startrnd
