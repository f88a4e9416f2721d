-- uses: trip_csv_ingest as trips, measured_trips
SELECT file_path, id, taxi, comm_pick, startrnd, total,
       least(coalesce(raw_permile, 4), 20) AS permile, least(coalesce(raw_permin, 1), 5) AS permin
FROM measured_trips
WHERE trip_tot < 500
