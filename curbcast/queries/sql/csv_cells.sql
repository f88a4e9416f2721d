-- Every archived line, split at the commas outside double quotes.
SELECT folder, file_path, line_no,
       starts_with(file_path, folder || '/') AND ends_with(file_path, '.csv') AS is_read,
       is_read AND line_no > 1 AND trim(line_text) != '' AS is_data,
       list_transform(
           regexp_extract_all(',' || line_text, ',((?:"[^"]*"?|[^,"])*)', 1),
           lambda cell: nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
       ) AS cells,
       list_transform(cells, lambda cell:
           CASE WHEN regexp_full_match(cell, '[+-]?[0-9.]+') THEN try_cast(cell AS FLOAT) END) AS numbers
FROM (SELECT 'taxi' AS folder, * FROM trip_csv_lines UNION ALL SELECT 'weather', * FROM weather_csv_lines)
