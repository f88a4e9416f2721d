-- uses: measured_trips
SELECT file_year, metric, count(*) AS n, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.95) AS q95,
       quantile_cont(value, 0.99) AS q99, quantile_cont(value, 0.999) AS q999
FROM (
    SELECT file_year, 'trip_tot' AS metric, trip_tot::DOUBLE AS value FROM trips
    UNION ALL SELECT file_year, 'permile', raw_permile FROM measured_trips WHERE trip_tot < 500
    UNION ALL SELECT file_year, 'permin', raw_permin FROM measured_trips WHERE trip_tot < 500
)
WHERE value IS NOT NULL
GROUP BY ALL
