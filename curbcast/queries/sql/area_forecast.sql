-- uses: newest_response as forecast_payloads, area_forecast_archive
SELECT * FROM area_forecast_archive
