-- The data lines of the accepted files, bound by name, each with its verdict.
-- uses: extract_fields
SELECT file_name, header, cells, texts[1] AS station_id, texts[2] AS station_type,
       texts[3] AS timestamp, numbers[4] AS pm25, numbers[5] AS pm10, numbers[6] AS no2,
       numbers[7] AS o3, numbers[8] AS so2, numbers[9] AS co, numbers[10] AS temperature,
       numbers[11] AS humidity,
       len(cells) = len(header) AND list_bool_and(
           [texts[i] IS NULL OR ifnull(isfinite(numbers[i]), false) FOR i IN range(4, 12)]
       ) AS line_accepted
FROM (
    SELECT file_name, header,
           [if(field IN ('', 'NA', 'NaN'), NULL, field) FOR field IN fields] AS cells,
           [cells[list_position(header, name)] FOR name IN declared] AS texts,
           [try_cast(text AS DOUBLE) FOR text IN texts] AS numbers
    FROM extract_fields
    WHERE file_accepted AND NOT is_header
)
