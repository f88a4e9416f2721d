-- uses: newest_response as forecast_payloads, archive_metric_values, metric_value_ranges
SELECT step, metric, comm_pick, time, value, c_min, c_max,
       'Showing predicted '
           || CASE metric WHEN 'd_mile' THEN '$/mile' WHEN 'd_min' THEN '$/driving minute'
                          WHEN 'd_ride' THEN '$/ride' ELSE 'rides/hour' END
           || strftime(time, ' for %A, %-I %p') AS caption,
       format('<br>${:,.2f}/mile<br>${:,.2f}/minute<br>${:,.2f}/ride<br>{:,} rides/hour',
              d_mile, d_min, d_ride, round_even(rides, 0)::BIGINT) AS summary
FROM archive_metric_values
JOIN metric_value_ranges USING (payload_id, metric)
