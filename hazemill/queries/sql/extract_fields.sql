-- The non-blank lines of each delivered file as lists of fields, beside the file's header.
SELECT *, row_number() OVER in_file = 1 AS is_header, first(fields) OVER in_file AS header,
       list_sort([name FOR name IN header IF name IN declared]) = list_sort(declared)
           AS file_accepted
FROM (
    SELECT file_name, position,
           [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields,
           ['station_id', 'station_type', 'timestamp', 'pm25', 'pm10', 'no2', 'o3', 'so2', 'co',
            'temperature', 'humidity'] AS declared
    FROM (
        SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
        FROM (
            SELECT file_name,
                   regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
            FROM extract_files
        )
    )
    WHERE line <> ''
)
WINDOW in_file AS (PARTITION BY file_name ORDER BY position)
