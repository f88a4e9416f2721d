-- uses: hourly_area_weather
SELECT * FROM hourly_area_weather WHERE startrnd < TIMESTAMP '2020-01-01'
