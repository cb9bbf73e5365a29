-- uses: corrections_merge, real_times
SELECT station_id, time::DATE AS date,
       CASE WHEN count(before) = 0 THEN 'added' WHEN count(after) = 0 THEN 'removed'
            ELSE 'changed' END AS change_kind,
       count(before) AS readings_before, count(after) AS readings_after,
       round(avg(before) + sign(avg(before)) * 1e-9, 2) AS avg_pm25_before,
       round(avg(after) + sign(avg(after)) * 1e-9, 2) AS avg_pm25_after
FROM (
    SELECT station_id, timestamp, pm25 AS before FROM raw_readings
    UNION ALL BY NAME
    SELECT station_id, timestamp, pm25 AS after FROM corrections_merge
)
JOIN real_times ON timestamp = text
WHERE station_id IS NOT NULL
GROUP BY ALL
HAVING readings_before <> readings_after OR avg_pm25_before <> avg_pm25_after
