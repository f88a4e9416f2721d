-- uses: hourly_area_weather
SELECT trnd, prnd, day, hour, comm_pick, count(d_hr_cab) AS n, quantile_cont(d_hr_cab, 0.05) AS q05,
       quantile_cont(d_hr_cab, 0.5) AS q50, quantile_cont(d_hr_cab, 0.95) AS q95
FROM hourly_area_weather
GROUP BY ALL
