-- uses: usable_readings
SELECT station_id, timestamp, count(*) AS copies, count(DISTINCT r) AS versions,
       min(pm25) AS min_pm25, max(pm25) AS max_pm25
FROM usable_readings r
GROUP BY ALL
HAVING copies > 1
