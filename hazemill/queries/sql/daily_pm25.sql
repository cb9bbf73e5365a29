-- Each station's mean PM2.5 on each date, also to two decimals, and the hours behind it.
-- uses: usable_readings
SELECT station_id, date, avg(pm25) AS mean, round(mean + sign(mean) * 1e-9, 2) AS avg_pm25,
       count(DISTINCT hour_start) AS hours
FROM usable_readings
WHERE pm25 IS NOT NULL
GROUP BY station_id, date
