SELECT * REPLACE (nullif(station_id, '') AS station_id, nullif(station_type, '') AS station_type,
                  nullif(timestamp, '') AS timestamp)
FROM raw_readings
