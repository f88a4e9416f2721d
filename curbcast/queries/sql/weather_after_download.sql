-- uses: weather_csv_ingest
WITH download AS (
    SELECT * EXCLUDE (file_path), 2020 AS file_year FROM weather_csv_ingest WHERE file_path = 'weather/hourly_2020.csv'
)
SELECT * FROM download
UNION ALL BY NAME
SELECT * FROM weather_obs WHERE file_year NOT IN (SELECT file_year FROM download)
