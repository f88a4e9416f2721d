WITH stored AS (
    SELECT * FROM trips WHERE file_year IN (SELECT file_year FROM trip_reload)
), differing AS (
    SELECT id FROM (SELECT * FROM stored EXCEPT SELECT * FROM trip_reload)
    UNION
    SELECT id FROM (SELECT * FROM trip_reload EXCEPT SELECT * FROM stored)
), counted AS (
    SELECT id,
           (SELECT count(*) FROM stored s WHERE s.id = d.id) AS old_rows,
           (SELECT count(*) FROM trip_reload r WHERE r.id = d.id) AS new_rows
    FROM differing d
)
SELECT id, CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change,
       old_rows, new_rows
FROM counted
