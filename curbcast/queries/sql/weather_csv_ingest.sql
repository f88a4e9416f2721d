-- uses: csv_cells
SELECT file_path, cells[1] AS station, try_strptime(cells[2], '%Y-%m-%dT%H:%M:%S') AS date,
       cells[3] AS report, numbers[44] AS tdry, numbers[45] AS precip
FROM csv_cells
WHERE folder = 'weather' AND is_data
