-- uses: area_forecast
SELECT a.comm_pick, a.step AS first_step, a.time AS first_time, max(b.time) AS last_time, sum(b.d_hr_cab) AS income
FROM area_forecast a JOIN area_forecast b ON b.comm_pick = a.comm_pick AND b.step BETWEEN a.step AND a.step + 7
GROUP BY a.comm_pick, a.step, a.time
HAVING count(b.d_hr_cab) = 8
QUALIFY row_number() OVER (PARTITION BY a.comm_pick ORDER BY round(income, 4) DESC, a.step) = 1
