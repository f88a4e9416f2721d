-- uses: area_history, city_history
SELECT 'area' AS grain, * FROM area_history
UNION ALL BY NAME
SELECT 'city' AS grain, * FROM city_history
