-- uses: response_limits, city_history
SELECT payload_id, h.*,
       (hour * 10000 + day * 1000 + trnd + prnd / 10) * CASE WHEN prnd > 0 THEN -1 ELSE 1 END AS crit
FROM response_limits JOIN city_history h ON day BETWEEN day_min AND day_max AND trnd BETWEEN trnd_min AND trnd_max
