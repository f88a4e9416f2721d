-- uses: newest_response as forecast_payloads, city_forecast_archive
SELECT * FROM city_forecast_archive
