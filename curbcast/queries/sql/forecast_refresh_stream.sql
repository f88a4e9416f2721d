-- uses: forecast_publish
SELECT * FROM forecast_publish
