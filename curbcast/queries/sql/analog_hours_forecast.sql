-- uses: forecast_points, hourly_city_weather
SELECT payload_id, step, time, count(distance)::INT AS analogs, max(distance) AS max_distance,
       avg(rides) AS rides, avg(d_hr_cab) AS d_hr_cab
FROM (
    SELECT payload_id, step, time, rides, d_hr_cab,
           round(abs(p.tdry - h.tdry::DOUBLE) + 50 * abs(p.precip - h.precip::DOUBLE), 2) AS distance
    FROM forecast_points p
    LEFT JOIN hourly_city_weather h
      ON h.day = p.day AND h.hour = p.hour AND h.tdry IS NOT NULL
     AND h.startrnd < date_trunc('hour', p.time) - to_hours(p.lead_hours)
    QUALIFY row_number() OVER (PARTITION BY payload_id, step ORDER BY distance, startrnd DESC) <= 10
)
GROUP BY ALL
