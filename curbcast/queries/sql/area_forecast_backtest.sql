-- uses: early_area_weather as hourly_area_weather, area_forecast_archive, actual_area_hours
SELECT comm_pick, count(*) AS pairs, avg(rides) AS predicted_rides, avg(real_rides) AS actual_rides,
       avg(abs(rides - real_rides)) AS rides_mae, avg(abs(d_hr_cab - real_income)) AS d_hr_cab_mae
FROM area_forecast_archive JOIN actual_area_hours ON area = comm_pick AND startrnd = date_trunc('hour', time)
WHERE rides IS NOT NULL
GROUP BY comm_pick
