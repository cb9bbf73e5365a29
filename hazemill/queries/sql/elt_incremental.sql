-- uses: accepted_lines, real_times, index_segments
WITH landed AS (
    SELECT r.* EXCLUDE (file_name, delivered_at)
    FROM (
        FROM raw_readings
        UNION ALL BY NAME
        SELECT * EXCLUDE (message_id, received_at) FROM (SELECT DISTINCT * FROM live_readings)
        UNION ALL BY NAME
        SELECT l.*, delivered_at
        FROM accepted_lines l JOIN extract_files USING (file_name)
        JOIN real_times ON timestamp = text
        WHERE station_id IS NOT NULL
    ) r
    LEFT JOIN real_times ON timestamp = text
    QUALIFY 1 = rank() OVER (
        PARTITION BY station_id, time::DATE ORDER BY delivered_at DESC NULLS LAST, file_name DESC)
), corrected AS (
    FROM landed ANTI JOIN reading_corrections USING (station_id, timestamp)
    UNION ALL BY NAME
    SELECT * EXCLUDE (correction_id, issued_at, is_delete)
    FROM reading_corrections
    QUALIFY NOT is_delete AND 1 = row_number() OVER (
        PARTITION BY station_id, timestamp ORDER BY issued_at DESC, correction_id DESC)
), filled AS (
    SELECT * REPLACE (
        ifnull(pm25, least(greatest(avg(pm25) OVER own, min(pm25) OVER own), max(pm25) OVER own))
            AS pm25,
        ifnull(pm10, avg(pm10) OVER own) AS pm10, ifnull(no2, avg(no2) OVER own) AS no2,
        ifnull(o3, avg(o3) OVER own) AS o3)
    FROM corrected
    WINDOW own AS (PARTITION BY station_id)
)
SELECT r.* REPLACE (time AS timestamp), base + slope * (pm25 - origin) AS aqi,
       hour(time) AS hour, dayofweek(time) AS day_of_week, time::DATE AS date,
       ifnull(label, 'Hazardous') AS health_category, ifnull(color, '#7E0023') AS health_color
FROM filled r
LEFT JOIN real_times ON timestamp = text
LEFT JOIN index_segments ON pm25 > above AND pm25 <= up_to
