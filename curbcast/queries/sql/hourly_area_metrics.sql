-- uses: trips_clean
SELECT startrnd, comm_pick, count(DISTINCT taxi) AS taxis, sum(total) AS sum_fares,
       avg(permile) AS avg_permile, avg(permin) AS avg_permin, count(*) AS rides,
       sum_fares / nullif(taxis, 0) AS d_hr_cab, sum_fares / rides AS avg_perride
FROM trips_clean
GROUP BY startrnd, comm_pick
