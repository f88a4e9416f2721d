-- uses: weather_binned, trips_clean
SELECT first_hour, last_hour, date_diff('hour', first_hour, last_hour) + 1 AS hours,
       count(total) AS lost_rides, coalesce(sum(total), 0) AS lost_revenue
FROM (
    SELECT timernd + INTERVAL 1 HOUR AS first_hour, lead(timernd) OVER (ORDER BY timernd) - INTERVAL 1 HOUR AS last_hour
    FROM weather_binned
    QUALIFY first_hour <= last_hour
)
LEFT JOIN trips_clean ON startrnd BETWEEN first_hour AND last_hour
GROUP BY first_hour, last_hour
