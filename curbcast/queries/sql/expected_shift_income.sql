-- uses: area_forecast, area_moves
-- Follows the cab forwards: the chance of being in each area at each step of each shift.
WITH RECURSIVE forecast AS MATERIALIZED (
    SELECT * FROM area_forecast
), chances AS MATERIALIZED (
    SELECT source, target, moves / sum(moves) OVER (PARTITION BY source) AS chance
    FROM area_moves
    WHERE source IN (SELECT comm_pick FROM forecast) AND target IN (SELECT comm_pick FROM forecast)
), whereabouts AS (
    SELECT step, comm_pick, time, 0 AS elapsed, comm_pick AS area, 1::DOUBLE AS mass FROM forecast
    UNION ALL
    SELECT step, comm_pick, time, elapsed + 1, coalesce(target, area), sum(mass * coalesce(chance, 1))
    FROM whereabouts LEFT JOIN chances ON source = area
    WHERE elapsed < 7
    GROUP BY ALL
)
SELECT w.step, w.comm_pick, w.time, max(elapsed) + 1 AS hours, sum(mass * coalesce(d_hr_cab, 0)) AS income
FROM whereabouts w JOIN forecast f ON f.step = w.step + elapsed AND f.comm_pick = area
GROUP BY ALL
