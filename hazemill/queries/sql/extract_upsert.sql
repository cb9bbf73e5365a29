-- uses: accepted_lines, real_times
SELECT r.* EXCLUDE (delivered_at)
FROM (
    FROM raw_readings
    UNION ALL BY NAME
    SELECT l.* EXCLUDE (file_name), file_name AS source_file, delivered_at
    FROM accepted_lines l JOIN extract_files USING (file_name) JOIN real_times ON timestamp = text
    WHERE station_id IS NOT NULL
) r
LEFT JOIN real_times ON timestamp = text
QUALIFY 1 = rank() OVER (
    PARTITION BY station_id, time::DATE ORDER BY delivered_at DESC NULLS LAST, source_file DESC)
