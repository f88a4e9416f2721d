-- Every raw trip with its start time, revenue and uncapped rates.
SELECT *,
       CASE WHEN regexp_full_match(start_str, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):\d\d:\d\d (?i)[AP]M')
            THEN try_strptime(start_str, '%m/%d/%Y %I:%M:%S %p') END AS start_time,
       date_trunc('hour', start_time) AS startrnd,
       (coalesce(fare, 0) + coalesce(tip, 0) + coalesce(extra, 0))::DOUBLE AS total,
       CASE WHEN dist::DOUBLE > 0.2::DOUBLE THEN total / dist::DOUBLE END AS raw_permile,
       CASE WHEN dur > 1 THEN total / (dur::DOUBLE / 60) END AS raw_permin
FROM trips
