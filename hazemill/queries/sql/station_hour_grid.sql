-- uses: usable_readings
SELECT station_id, grid.station_type, hour_start, count(timestamp) AS readings
FROM (
    SELECT *, unnest(range(TIMESTAMP '2025-11-01', TIMESTAMP '2025-12-01', INTERVAL 1 HOUR))
        AS hour_start
    FROM stations
) AS grid
LEFT JOIN usable_readings USING (station_id, hour_start)
GROUP BY ALL
