-- uses: area_forecast_archive
SELECT payload_id, step,
       row_number() OVER (
           PARTITION BY payload_id, step ORDER BY round(d_hr_cab, 4) DESC, avged_over DESC, comm_pick)::INT AS place,
       time, comm_pick, d_hr_cab, rides, avged_over
FROM area_forecast_archive
WHERE d_hr_cab IS NOT NULL
QUALIFY place <= 5
