-- uses: hourly_area_metrics
SELECT startrnd, try_cast(comm_pick AS INT) AS area, sum(rides) AS real_rides,
       sum(sum_fares) / nullif(sum(taxis), 0) AS real_income,
       sum(sum(sum_fares)) OVER same_hour / nullif(sum(sum(taxis)) OVER same_hour, 0) AS overall_income
FROM hourly_area_metrics
WHERE startrnd >= TIMESTAMP '2020-01-01' AND regexp_full_match(comm_pick, '[0-9]{1,4}')
GROUP BY startrnd, area
WINDOW same_hour AS (PARTITION BY startrnd)
