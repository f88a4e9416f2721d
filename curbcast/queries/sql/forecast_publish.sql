-- uses: area_forecast, city_forecast
SELECT 'area' AS grain, * FROM area_forecast
UNION ALL BY NAME
SELECT 'city' AS grain, * FROM city_forecast
