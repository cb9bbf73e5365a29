-- One row for each reading and key pollutant, nulls included.
SELECT station_id, station_type, timestamp, unnest(['pm25', 'pm10', 'no2', 'o3']) AS measure_name,
       unnest([pm25, pm10, no2, o3]) AS value
FROM raw_readings
