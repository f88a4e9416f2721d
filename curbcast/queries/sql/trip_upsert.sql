SELECT id,
       CASE WHEN NOT is_new THEN 'kept' WHEN id IN (SELECT id FROM trips) THEN 'replaced' ELSE 'inserted' END AS action,
       start_str, comm_pick, fare, tip, trip_tot
FROM (SELECT *, true AS is_new FROM trip_reload UNION ALL SELECT *, false FROM trips)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY is_new DESC, trip_tot DESC NULLS LAST, fare DESC NULLS LAST, tip DESC NULLS LAST,
             start_str DESC NULLS LAST, comm_pick DESC NULLS LAST) = 1
