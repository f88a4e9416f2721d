-- uses: newest_response as forecast_payloads, rebinned_points, hourly_area_weather
SELECT step, comm_pick, time, level, count(*) AS avged_over, avg(rides) AS rides, avg(d_hr_cab) AS d_hr_cab
FROM (
    SELECT step, comm_pick, time, rides, d_hr_cab,
           CASE WHEN f.hour != p.hour THEN 5 WHEN f.day != p.day THEN 4 WHEN f.prnd != p.prnd THEN 3
                WHEN f.trnd = p.trnd THEN 1 ELSE 2 END AS level
    FROM rebinned_points p, hourly_area_weather f
    WHERE comm_pick IS NOT NULL
)
GROUP BY step, comm_pick, time, level
QUALIFY level = min(level) OVER (PARTITION BY step, comm_pick)
