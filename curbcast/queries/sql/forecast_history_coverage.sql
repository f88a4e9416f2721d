-- uses: response_limits, city_candidates, area_candidates
SELECT l.*,
       (SELECT count(*) FROM city_candidates c WHERE c.payload_id = l.payload_id) AS city_buckets,
       coalesce(buckets, 0) AS area_buckets, area_min, area_max, (area_max - area_min + 1 - areas)::INT AS empty_areas
FROM response_limits l
LEFT JOIN (
    SELECT payload_id, count(*) AS buckets, min(area) AS area_min, max(area) AS area_max, count(DISTINCT area) AS areas
    FROM area_candidates
    GROUP BY payload_id
) a ON a.payload_id = l.payload_id
