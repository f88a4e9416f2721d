-- uses: hourly_area_metrics, weather_binned
SELECT h.*, w.* EXCLUDE (timernd)
FROM hourly_area_metrics h JOIN weather_binned w ON w.timernd = h.startrnd
