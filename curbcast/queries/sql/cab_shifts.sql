-- uses: measured_trips
WITH spans AS (
    SELECT taxi, start_time, start_time + to_seconds(greatest(floor(dur), 0)::BIGINT) AS end_time, total
    FROM measured_trips
    WHERE trip_tot < 500 AND taxi IS NOT NULL AND start_time IS NOT NULL
), marked AS (
    SELECT *, start_time - INTERVAL 2 HOUR > max(end_time) OVER (
               PARTITION BY taxi ORDER BY start_time
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS opens
    FROM spans
)
SELECT taxi, min(start_time) AS shift_start, max(end_time) AS shift_end, count(*) AS rides, sum(total) AS revenue,
       revenue / nullif(date_diff('second', shift_start, shift_end) / 3600, 0) AS d_hour
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY taxi ORDER BY start_time) AS shift FROM marked)
GROUP BY taxi, shift
