-- uses: measured_trips
SELECT id, taxi, comm_pick, startrnd, total,
       CASE WHEN raw_permile IS NULL THEN 4 ELSE least(raw_permile, 20) END AS permile,
       CASE WHEN raw_permin IS NULL THEN 1 ELSE least(raw_permin, 5) END AS permin
FROM measured_trips
WHERE trip_tot < 500
