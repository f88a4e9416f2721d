-- uses: both_histories, forecast_publish
SELECT grain || kind AS dataset, trnd, prnd, day, hour, comm_pick, payload_id, step, time, tdry, precip, crit,
       taxis, d_hr_cab, d_mile, d_min, rides, d_ride, avged_over
FROM (
    SELECT '_history' AS kind, * FROM both_histories
    UNION ALL BY NAME
    SELECT '_forecast' AS kind, * REPLACE (comm_pick::VARCHAR AS comm_pick) FROM forecast_publish
)
