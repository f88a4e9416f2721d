SELECT date, tdry, rain AS precip,
       date_trunc('hour', date) AS timernd,
       round(tdry::DOUBLE / 10) * 10 + 0 AS trnd,
       CASE WHEN rain = 0 THEN 0 WHEN rain > 0 AND rain::DOUBLE <= 0.2::DOUBLE THEN 0.2 ELSE 1 END::DOUBLE AS prnd,
       isodow(date)::INT AS day,
       hour(date)::INT AS hour
FROM (SELECT *, coalesce(precip, 0) AS rain FROM weather_obs)
WHERE station = '72534014819' AND report = 'FM-15'
