-- uses: distinct_messages
SELECT station_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS readings,
       avg(pm25) AS avg_pm25, max(pm25) AS max_pm25,
       count(*) FILTER (pm25 > 55.4) AS unhealthy_readings
FROM distinct_messages
WHERE station_id IS NOT NULL AND received_at <= timestamp + INTERVAL 2 HOURS
GROUP BY ALL
