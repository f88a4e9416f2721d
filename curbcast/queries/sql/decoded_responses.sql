-- Every weather response with its status and its points: current, then all hourly entries but the first.
SELECT payload_id, document, entries,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN NOT coalesce(json_type(document, '$.timezone_offset') IN ('BIGINT', 'UBIGINT')
                              AND json_type(document, '$.current') = 'OBJECT'
                              AND json_type(document, '$.hourly') = 'ARRAY', false) THEN 'incomplete'
            WHEN list_bool_and(list_transform(entries, lambda entry: coalesce(
                     json_type(entry, '$.dt') IN ('BIGINT', 'UBIGINT')
                     AND json_type(entry, '$.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))) THEN 'ok'
            ELSE 'bad_point' END AS status
FROM (
    SELECT payload_id, CASE WHEN json_valid(body) THEN body ELSE 'null' END::JSON AS document,
           [json_extract(document, '$.current')] || json_extract(document, '$.hourly[*]')[2:] AS entries
    FROM forecast_payloads
)
