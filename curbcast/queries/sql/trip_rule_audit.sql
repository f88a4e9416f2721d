-- uses: measured_trips, weather_binned
SELECT file_year, company, count(*) AS raw_rows,
       count(*) FILTER (trip_tot IS NULL) AS no_total,
       count(*) FILTER (trip_tot >= 500) AS over_limit,
       count(*) FILTER (trip_tot < 500 AND startrnd IS NULL) AS bad_time,
       count(*) FILTER (trip_tot < 500 AND startrnd IS NOT NULL AND NOT used) AS no_weather,
       count(*) FILTER (used) AS used_rows,
       count(*) FILTER (used AND comm_pick IS NULL) AS no_area,
       count(*) FILTER (used AND taxi IS NULL) AS no_cab,
       count(*) FILTER (used AND raw_permile IS NULL) AS default_permile,
       count(*) FILTER (used AND raw_permin IS NULL) AS default_permin,
       count(*) FILTER (used AND raw_permile > 20.0001) AS capped_permile,
       count(*) FILTER (used AND raw_permin > 5.0001) AS capped_permin
FROM (
    SELECT *, trip_tot < 500 AND EXISTS (SELECT 1 FROM weather_binned WHERE timernd = startrnd) AS used
    FROM measured_trips
)
GROUP BY file_year, company
