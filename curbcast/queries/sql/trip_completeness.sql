SELECT date_trunc('month', try_strptime(start_str, '%m/%d/%Y %I:%M:%S %p'))::DATE AS month, company,
       count(DISTINCT id) AS final_trips,
       count(DISTINCT id) FILTER (id IN (SELECT id FROM trips)) AS known_trips,
       known_trips / final_trips AS completeness
FROM trip_reload
WHERE regexp_full_match(start_str, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):\d\d:\d\d (?i)[AP]M') AND month IS NOT NULL
GROUP BY month, company
