-- uses: usable_readings
SELECT station_id, min(timestamp) AS first_at, max(timestamp) AS last_at, count(*) AS readings,
       highest AS pm25
FROM (
    SELECT station_id, timestamp, max(pm25) AS highest,
           row_number() OVER (PARTITION BY station_id ORDER BY timestamp)
           - row_number() OVER (PARTITION BY station_id, highest ORDER BY timestamp) AS run
    FROM usable_readings
    WHERE pm25 IS NOT NULL
    GROUP BY station_id, timestamp
)
GROUP BY station_id, highest, run
HAVING readings >= 6
