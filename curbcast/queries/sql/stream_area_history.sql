-- uses: area_history
SELECT * FROM area_history
