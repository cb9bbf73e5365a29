-- uses: usable_readings
SELECT station_id, hour_start, count(*) AS readings,
       avg(COLUMNS('^(pm25|pm10|no2|o3|so2|co|temperature|humidity)$'))
FROM (SELECT DISTINCT * FROM usable_readings)
GROUP BY ALL
