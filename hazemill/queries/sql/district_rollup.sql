SELECT ['district_type', 'district', 'type', 'network'][grouping(district_id, station_type) + 1]
           AS level,
       district_id, station_type, count(*) AS readings, count(DISTINCT station_id) AS stations,
       avg(pm25) AS avg_pm25, sum(pm25 / measured) / count(DISTINCT station_id) AS station_avg_pm25,
       100 * avg((pm25 > 55.4)::INT) AS pct_unhealthy
FROM (
    SELECT station_id, pm25, count(*) OVER (PARTITION BY station_id) AS measured
    FROM raw_readings
    WHERE pm25 IS NOT NULL
)
JOIN stations USING (station_id)
GROUP BY CUBE (district_id, station_type)
HAVING readings > 0
