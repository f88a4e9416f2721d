-- uses: decoded_responses
SELECT payload_id, status,
       CASE WHEN status = 'ok' THEN make_timestamp((document ->> '$.current.dt')::BIGINT * 1000000) END AS issued_at,
       CASE WHEN status = 'ok' THEN len(entries)::INT END AS points
FROM decoded_responses
