-- uses: hourly_city_weather
SELECT * FROM hourly_city_weather WHERE startrnd < TIMESTAMP '2020-01-01'
