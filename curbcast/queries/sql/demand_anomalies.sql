-- uses: hourly_area_weather
SELECT *, (rides - expected_rides) / sqrt(expected_rides) AS score
FROM (
    SELECT startrnd, comm_pick, trnd, prnd, rides, count(*) OVER others AS peers,
           avg(rides::DOUBLE) OVER others AS expected_rides
    FROM hourly_area_weather
    WINDOW others AS (
        PARTITION BY comm_pick, trnd, prnd, day, hour
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
WHERE abs(score) >= 3
