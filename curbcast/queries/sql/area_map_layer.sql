-- uses: area_forecast
SELECT comm_pick, time, d_mile AS value, community, geometry
FROM area_forecast JOIN area_boundaries ON comm_pick = area_numbe::INT
WHERE step = 0
