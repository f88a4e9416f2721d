-- uses: hourly_area_weather
SELECT startrnd, comm_pick, trnd, prnd, rides, d_hr_cab, count(*) OVER earlier AS prior_count,
       avg(rides) OVER earlier AS prior_rides, avg(d_hr_cab) OVER earlier AS prior_d_hr_cab
FROM hourly_area_weather
WINDOW earlier AS (
    PARTITION BY comm_pick, trnd, prnd, day, hour ORDER BY startrnd
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)
