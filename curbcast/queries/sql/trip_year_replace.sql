SELECT * FROM trip_reload
UNION ALL
SELECT * FROM trips WHERE file_year NOT IN (SELECT file_year FROM trip_reload)
