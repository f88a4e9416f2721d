-- uses: csv_cells
SELECT file_path, cells[1] AS id, cells[2] AS taxi, cells[3] AS start_str, cells[4] AS end_str,
       numbers[5] AS dur, numbers[6] AS dist, cells[7] AS tract_pick, cells[8] AS tract_drop,
       cells[9] AS comm_pick, cells[10] AS comm_drop, numbers[11] AS fare, numbers[12] AS tip,
       numbers[13] AS toll, numbers[14] AS extra, numbers[15] AS trip_tot, cells[16] AS payment_type,
       cells[17] AS company, cells[18] AS pick_lat, cells[19] AS pick_lon, cells[20] AS pick_location,
       cells[21] AS drop_lat, cells[22] AS drop_lon, cells[23] AS drop_location
FROM csv_cells
WHERE folder = 'taxi' AND is_data
