-- uses: area_matches
SELECT comm_pick,
       CASE WHEN bucket.crit IS NULL THEN 'none'
            WHEN (prnd = 0) != (bucket.prnd = 0) THEN 'wetness'
            WHEN hour != bucket.hour THEN 'hour'
            WHEN day != bucket.day THEN 'day'
            WHEN trnd != bucket.trnd THEN 'temperature'
            WHEN prnd != bucket.prnd THEN 'rain' ELSE 'exact' END AS kind,
       count(*) AS points, count(*) FILTER (bucket.avged_over = 1) AS thin_points,
       count(*) / sum(count(*)) OVER (PARTITION BY comm_pick) AS share
FROM area_matches
GROUP BY comm_pick, kind
