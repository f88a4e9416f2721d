-- uses: hourly_area_weather
WITH usable AS (
    SELECT *, startrnd < TIMESTAMP '2020-01-01' AS is_past
    FROM hourly_area_weather
    WHERE comm_pick IS NOT NULL AND trnd IS NOT NULL
)
SELECT comm_pick, count(*) AS test_rows, count(by_weather) AS covered_rows,
       avg(abs(by_weather - rides)) AS weather_mae,
       avg(abs(by_calendar - rides)) FILTER (by_weather IS NOT NULL) AS calendar_mae
FROM usable
LEFT JOIN (SELECT comm_pick, trnd, prnd, day, hour, avg(rides) AS by_weather FROM usable WHERE is_past GROUP BY ALL)
    USING (comm_pick, trnd, prnd, day, hour)
LEFT JOIN (SELECT comm_pick, day, hour, avg(rides) AS by_calendar FROM usable WHERE is_past GROUP BY ALL)
    USING (comm_pick, day, hour)
WHERE NOT is_past
GROUP BY comm_pick
