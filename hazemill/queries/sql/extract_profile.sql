-- uses: extract_fields, extract_lines, real_times
SELECT file_name,
       file_name IN (SELECT file_name FROM extract_fields WHERE file_accepted) AS accepted,
       count(*) FILTER (line_accepted) AS row_count,
       count(*) FILTER (NOT line_accepted) AS rejected_lines,
       min(time::DATE) FILTER (line_accepted) AS first_date,
       max(time::DATE) FILTER (line_accepted) AS last_date,
       ifnull(string_agg(DISTINCT station_id, ',' ORDER BY station_id) FILTER (line_accepted), '')
           AS stations,
       count(*) FILTER (line_accepted AND pm25 IS NULL) AS pm25_nulls,
       count(*) FILTER (line_accepted AND no2 IS NULL) AS no2_nulls
FROM extract_files
LEFT JOIN extract_lines USING (file_name)
LEFT JOIN real_times ON timestamp = text
GROUP BY file_name
