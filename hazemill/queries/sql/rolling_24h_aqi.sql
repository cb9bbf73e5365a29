-- uses: hourly_pm25, index_segments
SELECT r.*, base + slope * (avg_pm25_24h - origin) AS aqi
FROM (
    SELECT station_id, hour_start, (count(*) OVER last_day)::INT AS hours_present,
           if(hours_present >= 18, avg(pm25) OVER last_day, NULL) AS avg_pm25_24h
    FROM hourly_pm25
    WINDOW last_day AS (
        PARTITION BY station_id ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING)
) r
LEFT JOIN index_segments ON avg_pm25_24h > above AND avg_pm25_24h <= up_to
