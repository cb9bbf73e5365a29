-- uses: usable_readings
SELECT station_id, min(hour_start) AS episode_start,
       max(hour_start) + INTERVAL 1 HOUR AS episode_end,
       count(DISTINCT hour_start) AS hours, max(pm25) AS peak_pm25,
       first(timestamp ORDER BY pm25 DESC, timestamp) AS peak_at
FROM (
    SELECT *, hour_start - to_hours(dense_rank() OVER (PARTITION BY station_id ORDER BY hour_start))
        AS episode
    FROM usable_readings
    WHERE pm25 > 55.4
)
GROUP BY station_id, episode
HAVING hours >= 3
