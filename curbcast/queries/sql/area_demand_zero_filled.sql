-- uses: weather_binned, hourly_area_metrics
SELECT trnd, prnd, day, hour, a.comm_pick, count(*) AS hours, count(h.rides) AS active_hours,
       avg(coalesce(h.rides, 0)) AS rides
FROM weather_binned
JOIN (SELECT DISTINCT comm_pick FROM trips_clean) a ON a.comm_pick IS NOT NULL
LEFT JOIN hourly_area_metrics h ON h.startrnd = timernd AND h.comm_pick = a.comm_pick
WHERE timernd IN (SELECT startrnd FROM trips_clean)
GROUP BY ALL
