-- uses: histories_and_forecasts
SELECT * FROM histories_and_forecasts
