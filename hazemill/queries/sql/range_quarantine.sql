-- uses: real_times
SELECT r.*, array_to_string(
    [if(station_id IS NULL, 'station_id', NULL), if(time IS NULL, 'timestamp', NULL)] || [
        if(pair[2] NOT BETWEEN ranges[pair[1]][1] AND ranges[pair[1]][2], pair[1], NULL)
        FOR pair IN list_zip(
            ['pm25', 'pm10', 'no2', 'o3', 'so2', 'co', 'temperature', 'humidity'],
            [pm25, pm10, no2, o3, so2, co, temperature, humidity])
    ], ',') AS faults
FROM raw_readings r
LEFT JOIN real_times ON timestamp = text
JOIN (
    SELECT map(list(measure_name), list([min_valid, max_valid])) AS ranges FROM measure_specs
) ON true
WHERE faults <> ''
