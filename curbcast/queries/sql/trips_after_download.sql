-- uses: trip_csv_ingest
WITH download AS (
    SELECT * EXCLUDE (file_path), 2020 AS file_year FROM trip_csv_ingest WHERE starts_with(file_path, 'taxi/2020/')
)
SELECT * FROM download
UNION ALL BY NAME
SELECT * FROM trips WHERE file_year NOT IN (SELECT file_year FROM download)
