-- uses: city_forecast
SELECT step, time, strftime(time, '%b %-d, %-I %p') AS label, tdry, precip, precip * 10 AS precip_x10,
       rides, d_hr_cab, d_mile
FROM city_forecast
