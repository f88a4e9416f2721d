SELECT * FROM weather_reload
UNION ALL
SELECT * FROM weather_obs WHERE file_year NOT IN (SELECT file_year FROM weather_reload)
