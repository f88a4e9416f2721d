-- uses: response_limits, area_history
SELECT payload_id, h.*, try_cast(comm_pick AS INT) AS area,
       (hour * 10000 + day * 1000 + trnd + prnd / 10) * CASE WHEN prnd > 0 THEN -1 ELSE 1 END AS crit
FROM response_limits JOIN area_history h ON day BETWEEN day_min AND day_max AND trnd BETWEEN trnd_min AND trnd_max
WHERE regexp_full_match(comm_pick, '[0-9]{1,4}')
