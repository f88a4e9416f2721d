-- uses: forecast_points, weather_binned
WITH paired AS (
    SELECT lead_hours, p.tdry AS x, w.tdry::DOUBLE AS y
    FROM forecast_points p JOIN weather_binned w ON w.timernd = date_trunc('hour', p.time)
    WHERE w.tdry IS NOT NULL AND p.tdry BETWEEN -100 AND 200
), fitted AS (
    SELECT lead_hours, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM paired
    GROUP BY lead_hours
    HAVING count(DISTINCT x) >= 3
)
SELECT lead_hours, count(*) AS pairs, intercept, slope, sqrt(avg((y - x) ** 2)) AS rmse_before,
       sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse_after
FROM paired LEFT JOIN fitted USING (lead_hours)
GROUP BY lead_hours, intercept, slope
