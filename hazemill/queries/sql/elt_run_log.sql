-- uses: extract_fields, accepted_lines, index_segments
WITH runs(run_number, triggered_at) AS (
    VALUES (1, TIMESTAMP '2025-12-01 03:00:00'), (2, TIMESTAMP '2025-12-01 06:00:00'),
           (3, TIMESTAMP 'infinity')
), seen AS (
    SELECT run_number, file_name FROM runs LEFT JOIN extract_files ON delivered_at <= triggered_at
), headers AS (
    SELECT run_number, count(file_name) AS files, count(file_name) - count(header) AS rejected_files,
           ifnull(array_to_string(list_sort(list_distinct(flatten(list(header)))), ','), '')
               AS column_names
    FROM seen LEFT JOIN (FROM extract_fields WHERE is_header AND file_accepted) USING (file_name)
    GROUP BY run_number
), loaded AS (
    SELECT run_number, count(aqi) AS raw_count, count(aqi) AS analytics_count,
           count(aqi) - count(pm25) AS pm25_nulls, count(aqi) - count(no2) AS no2_nulls,
           round(avg(aqi) + sign(avg(aqi)) * 1e-9, 2) AS avg_aqi
    FROM seen LEFT JOIN (
        SELECT *, base + if(label = 'Hazardous', 1, slope) * (ifnull(pm25, 0) - origin) AS aqi
        FROM accepted_lines
        JOIN index_segments ON ifnull(pm25, 0) > above AND ifnull(pm25, 0) <= up_to
    ) USING (file_name)
    GROUP BY run_number
)
SELECT run_number, files,
       CASE WHEN files > 0 THEN COLUMNS(* EXCLUDE (run_number, files)) END
FROM headers JOIN loaded USING (run_number)
