-- uses: csv_cells
WITH descriptors AS (
    SELECT folder,
           list_filter(split(split(schema_text, chr(10))[1], ','), lambda name: name != '') AS names,
           split(split(schema_text, chr(10))[2], ',') AS types
    FROM csv_schemas
), checked AS (
    SELECT *,
           is_data AND len(cells) < len(names) AS is_short,
           is_data AND len(cells) > len(types) AS is_long,
           is_data AND list_bool_or(list_transform(types, lambda kind, i: cells[i] IS NOT NULL AND CASE kind
               WHEN 'float' THEN numbers[i] IS NULL
               WHEN 'timestamp' THEN try_strptime(cells[i], '%Y-%m-%dT%H:%M:%S') IS NULL
               ELSE false END)) AS is_bad
    FROM csv_cells JOIN descriptors USING (folder)
)
SELECT folder, file_path, is_read,
       CASE WHEN is_read THEN bool_or(line_no = 1 AND cells IS NOT DISTINCT FROM names) END AS header_ok,
       CASE WHEN is_read THEN count(*) FILTER (is_data) END AS data_rows,
       CASE WHEN is_read THEN count(*) FILTER (is_short) END AS short_rows,
       CASE WHEN is_read THEN count(*) FILTER (is_long) END AS long_rows,
       CASE WHEN is_read THEN count(*) FILTER (is_bad) END AS bad_cell_rows,
       CASE WHEN is_read THEN count(*) FILTER (is_short OR is_long OR is_bad) END AS faulty_rows
FROM checked
GROUP BY folder, file_path, is_read
