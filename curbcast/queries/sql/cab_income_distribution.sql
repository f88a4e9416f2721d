-- uses: trips_clean
SELECT month, count(*) AS cabs, sum(hours)::BIGINT AS cab_hours, avg(rate) AS mean_rate,
       quantile_cont(rate, 0.05) AS q05, quantile_cont(rate, 0.5) AS q50, quantile_cont(rate, 0.95) AS q95
FROM (
    SELECT date_trunc('month', startrnd)::DATE AS month, count(DISTINCT startrnd) AS hours, sum(total) / hours AS rate
    FROM trips_clean
    WHERE taxi IS NOT NULL AND startrnd IS NOT NULL
    GROUP BY month, taxi
)
GROUP BY month
