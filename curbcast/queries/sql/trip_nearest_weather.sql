-- uses: measured_trips, weather_binned
WITH preferred AS (
    SELECT date, tdry, precip FROM weather_binned WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY tdry DESC NULLS LAST, precip DESC) = 1
), matched AS (
    SELECT id, start_time,
           CASE WHEN later.date IS NULL OR start_time - earlier.date <= later.date - start_time
                THEN earlier ELSE later END AS report
    FROM (SELECT * FROM measured_trips WHERE trip_tot < 500 AND start_time IS NOT NULL)
    ASOF LEFT JOIN preferred earlier ON start_time >= earlier.date
    ASOF LEFT JOIN preferred later ON start_time <= later.date
)
SELECT id, start_time, report.date, report.tdry, report.precip,
       date_diff('second', start_time, report.date) AS gap_seconds
FROM matched
