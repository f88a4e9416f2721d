-- uses: forecast_points, weather_binned
SELECT lead_hours, count(*) AS pairs, avg(abs(p.tdry - w.tdry)) AS temp_mae,
       count(*) FILTER (p.trnd = w.trnd) AS same_trnd,
       count(*) FILTER (p.precip > 0 AND w.precip > 0) AS hits,
       count(*) FILTER (NOT p.precip > 0 AND w.precip > 0) AS misses,
       count(*) FILTER (p.precip > 0 AND NOT w.precip > 0) AS false_alarms
FROM forecast_points p JOIN weather_binned w ON w.timernd = date_trunc('hour', p.time)
WHERE w.tdry IS NOT NULL
GROUP BY lead_hours
