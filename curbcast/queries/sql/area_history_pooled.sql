-- uses: hourly_area_weather
SELECT trnd, prnd, day, hour, comm_pick, sum(rides)::BIGINT AS total_rides, sum(taxis)::BIGINT AS cab_hours,
       sum(sum_fares) / nullif(cab_hours, 0) AS d_hr_cab, sum(avg_permile * rides) / total_rides AS d_mile,
       sum(avg_permin * rides) / total_rides AS d_min, sum(sum_fares) / total_rides AS d_ride
FROM hourly_area_weather
GROUP BY trnd, prnd, day, hour, comm_pick
