-- uses: hourly_area_weather
SELECT trnd, prnd, day, hour, comm_pick, avg(taxis) AS taxis, avg(d_hr_cab) AS d_hr_cab,
       avg(avg_permile) AS d_mile, avg(avg_permin) AS d_min, avg(rides) AS rides,
       avg(avg_perride) AS d_ride, count(*) AS avged_over
FROM hourly_area_weather
GROUP BY ALL
