-- uses: decoded_responses
WITH listed AS (
    SELECT payload_id, try_cast(document ->> 'timezone_offset' AS BIGINT) AS shift,
           unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
    FROM decoded_responses
    WHERE status = 'ok'
), typed AS (
    SELECT payload_id, position, make_timestamp(((entry ->> 'dt')::BIGINT + shift) * 1000000) AS time,
           (entry ->> 'temp')::DOUBLE AS tdry,
           CASE WHEN json_type(entry, '$.rain.1h') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (entry ->> '$.rain.1h')::DOUBLE ELSE 0 END AS precip
    FROM listed
)
SELECT payload_id,
       (row_number() OVER (PARTITION BY payload_id ORDER BY time, position) - 1)::INT AS step,
       time,
       date_diff('hour', first(time) OVER (PARTITION BY payload_id ORDER BY position), time)::INT AS lead_hours,
       tdry, precip,
       round_even(tdry / 10, 0) * 10 + 0 AS trnd,
       ceil(precip * 5) / 5 + 0 AS prnd,
       isodow(time)::INT AS day,
       hour(time)::INT AS hour,
       (hour * 10000 + day * 1000 + trnd + prnd / 10) * CASE WHEN prnd > 0 THEN -1 ELSE 1 END AS crit
FROM typed
