SELECT comm_pick::INT AS source, comm_drop::INT AS target, count(*) AS moves
FROM trips
WHERE trip_tot < 500 AND regexp_full_match(comm_pick, '[0-9]{1,4}') AND regexp_full_match(comm_drop, '[0-9]{1,4}')
GROUP BY ALL
