-- uses: hourly_area_metrics
WITH monthly AS (
    SELECT comm_pick, date_trunc('month', startrnd)::DATE AS month, sum(rides)::BIGINT AS rides,
           sum(sum_fares) AS revenue, sum(sum_fares) / nullif(sum(taxis), 0) AS d_hr_cab
    FROM hourly_area_metrics
    WHERE startrnd IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, p.rides AS prior_rides, p.d_hr_cab AS prior_d_hr_cab, m.rides / p.rides AS rides_ratio
FROM monthly m
LEFT JOIN monthly p ON p.comm_pick IS NOT DISTINCT FROM m.comm_pick AND p.month = m.month - INTERVAL 12 MONTH
