SELECT station_id, received_at AS last_heard,
       lead(received_at) OVER (PARTITION BY station_id ORDER BY received_at) AS resumed_at
FROM live_readings
WHERE station_id IS NOT NULL
QUALIFY ifnull(resumed_at, (SELECT max(received_at) FROM live_readings))
        > last_heard + INTERVAL 3 HOURS
