-- uses: measured_trips, weather_binned
WITH known AS MATERIALIZED (
    SELECT row_number() OVER () AS ride, id, comm_pick, dist, coalesce(dur, 0) AS dur, total,
           hour(startrnd) AS hour, wet
    FROM measured_trips
    JOIN (SELECT timernd, max(prnd) > 0 AS wet FROM weather_binned GROUP BY timernd) ON timernd = startrnd
    WHERE trip_tot < 500 AND comm_pick IS NOT NULL AND dist > 0
)
SELECT w.id, w.comm_pick, w.dist, w.dur, w.total,
       d.id AS match_id, d.dist AS match_dist, d.dur AS match_dur, d.total AS match_total
FROM known w LEFT JOIN known d ON NOT d.wet AND d.comm_pick = w.comm_pick AND d.hour = w.hour
WHERE w.wet
QUALIFY row_number() OVER (
    PARTITION BY w.ride ORDER BY abs(d.dist::DOUBLE - w.dist::DOUBLE), d.dist, d.id, d.dur, d.total) = 1
