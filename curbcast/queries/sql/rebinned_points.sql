-- uses: forecast_points
-- The forecast points with the bins of the history.
SELECT *, (hour * 10000 + day * 1000 + trnd + prnd / 10) * CASE WHEN prnd > 0 THEN -1 ELSE 1 END AS crit
FROM (
    SELECT * EXCLUDE (trnd, prnd, crit),
           round(tdry / 10) * 10 + 0 AS trnd,
           CASE WHEN precip = 0 THEN 0 WHEN precip > 0 AND precip <= 0.2 THEN 0.2 ELSE 1 END::DOUBLE AS prnd
    FROM forecast_points
)
