-- uses: area_history as old_history, history_refresh as new_history
SELECT coalesce(n.trnd, o.trnd) AS trnd, coalesce(n.prnd, o.prnd) AS prnd, coalesce(n.day, o.day) AS day,
       coalesce(n.hour, o.hour) AS hour, coalesce(n.comm_pick, o.comm_pick) AS comm_pick,
       CASE WHEN o.day IS NULL THEN 'inserted' WHEN n.day IS NULL THEN 'deleted' ELSE 'matched' END AS action,
       n.taxis, n.d_hr_cab, n.d_mile, n.d_min, n.rides, n.d_ride, n.avged_over, o.avged_over AS old_avged_over
FROM (SELECT * FROM new_history WHERE grain = 'area') n
FULL JOIN old_history o
  ON n.trnd IS NOT DISTINCT FROM o.trnd AND n.prnd = o.prnd AND n.day = o.day AND n.hour = o.hour
 AND n.comm_pick IS NOT DISTINCT FROM o.comm_pick
