-- uses: usable_readings
SELECT station_id, timestamp AS valid_from,
       lead(timestamp) OVER (PARTITION BY station_id ORDER BY timestamp) AS valid_to,
       kind AS station_type
FROM (
    SELECT station_id, timestamp, min(station_type) AS kind
    FROM usable_readings
    WHERE station_type IS NOT NULL
    GROUP BY station_id, timestamp
    QUALIFY kind IS DISTINCT FROM lag(kind) OVER (PARTITION BY station_id ORDER BY timestamp)
)
