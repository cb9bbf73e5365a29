-- Each station's mean PM2.5 in each clock hour that has one.
-- uses: usable_readings
SELECT station_id, hour_start, avg(pm25) AS pm25
FROM usable_readings
WHERE pm25 IS NOT NULL
GROUP BY ALL
