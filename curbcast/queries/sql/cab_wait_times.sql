-- uses: measured_trips, cab_shifts, weather_binned
WITH rides AS (
    SELECT DISTINCT taxi, start_time, start_time + to_seconds(greatest(floor(dur), 0)::BIGINT) AS end_time,
           id, comm_pick, comm_drop
    FROM measured_trips
    WHERE trip_tot < 500 AND taxi IS NOT NULL AND start_time IS NOT NULL
), followed AS (
    SELECT comm_drop, end_time, lead(comm_pick) OVER shift AS next_pick,
           date_diff('second', end_time, lead(start_time) OVER shift) / 60 AS gap
    FROM rides JOIN cab_shifts ON rides.taxi = cab_shifts.taxi AND start_time BETWEEN shift_start AND shift_end
    WINDOW shift AS (PARTITION BY rides.taxi, shift_start
                     ORDER BY start_time, end_time, id NULLS FIRST, comm_pick NULLS FIRST, comm_drop NULLS FIRST)
)
SELECT comm_drop, isodow(end_time)::INT AS day, hour(end_time)::INT AS hour, prnd,
       count(*) AS dropoffs, count(gap) AS next_fares, count(*) FILTER (next_pick = comm_drop) AS same_area,
       avg(if(gap < 0, 0, gap)) AS mean_wait, median(if(gap < 0, 0, gap)) AS median_wait
FROM followed
LEFT JOIN (SELECT timernd, max(prnd) AS prnd FROM weather_binned GROUP BY ALL) ON timernd = date_trunc('hour', end_time)
GROUP BY ALL
