-- uses: accepted_lines, real_times
WITH channels AS (
    SELECT l.*, time::DATE AS date, true AS is_feed
    FROM live_readings l JOIN real_times ON timestamp = text
    UNION ALL BY NAME
    SELECT l.*, time::DATE AS date, false AS is_feed
    FROM accepted_lines l JOIN extract_files USING (file_name) JOIN real_times ON timestamp = text
    QUALIFY 1 = rank() OVER (PARTITION BY station_id, date ORDER BY delivered_at DESC, file_name DESC)
), measures AS (
    SELECT station_id, date, timestamp, measure_name,
           bool_or(is_feed) AS in_feed, bool_or(NOT is_feed) AS in_extracts,
           list_sort(list_distinct(list(if(is_feed, value + 0, NULL)))) AS fed,
           list_sort(list_distinct(list(if(is_feed, NULL, value + 0)))) AS extracted
    FROM channels UNPIVOT INCLUDE NULLS (
        value FOR measure_name IN (pm25, pm10, no2, o3, so2, co, temperature, humidity))
    WHERE station_id IS NOT NULL
    GROUP BY station_id, date, timestamp, measure_name
)
SELECT station_id, date, count(*) FILTER (NOT in_extracts) AS feed_only,
       count(*) FILTER (NOT in_feed) AS extract_only, count(*) FILTER (differs) AS conflicting,
       count(*) FILTER (in_feed AND in_extracts AND NOT differs) AS agreeing,
       count(*) FILTER (recoverable) AS pm25_recoverable
FROM (
    SELECT station_id, date, timestamp, in_feed, in_extracts,
           bool_or(fed <> [] AND extracted <> [] AND fed <> extracted) AS differs,
           bool_or(measure_name = 'pm25' AND fed <> [] AND extracted = []) AS recoverable
    FROM measures
    GROUP BY ALL
)
GROUP BY ALL
