-- uses: early_city_weather as hourly_city_weather, city_matches, hourly_city_metrics
SELECT lead_hours, count(*) AS pairs, avg(bucket.rides) AS predicted_rides, avg(a.rides) AS actual_rides,
       avg(abs(bucket.rides - a.rides)) AS rides_mae, avg(abs(bucket.d_hr_cab - a.d_hr_cab)) AS d_hr_cab_mae
FROM city_matches JOIN hourly_city_metrics a ON a.startrnd = date_trunc('hour', time)
WHERE time >= TIMESTAMP '2020-01-01' AND bucket.rides IS NOT NULL
GROUP BY lead_hours
