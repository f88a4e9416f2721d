-- uses: early_area_weather as hourly_area_weather, best_areas_per_hour, actual_area_hours
SELECT place, count(*) AS recommendations, count(real_income) AS pairs,
       avg(d_hr_cab) FILTER (real_income IS NOT NULL) AS predicted_income, avg(real_income) AS actual_income,
       avg(overall_income) FILTER (real_income IS NOT NULL) AS usual_income
FROM best_areas_per_hour LEFT JOIN actual_area_hours ON area = comm_pick AND startrnd = date_trunc('hour', time)
WHERE time >= TIMESTAMP '2020-01-01'
GROUP BY place
