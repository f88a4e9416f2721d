-- uses: archive_metric_values
SELECT payload_id, metric, count(value) AS n,
       CASE WHEN metric != 'rides' THEN quantile_cont(value, 0.05) END AS q_low,
       CASE WHEN metric != 'rides' THEN quantile_cont(value, 0.95) ELSE quantile_cont(value, 0.99) END AS q_high,
       CASE WHEN metric != 'rides' THEN floor(round(q_low, 4)) ELSE 20 END::BIGINT AS c_min,
       ceil(round(q_high, 4))::BIGINT AS c_max
FROM archive_metric_values
GROUP BY payload_id, metric
