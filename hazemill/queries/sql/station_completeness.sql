-- uses: key_pollutant_values, real_times
SELECT station_id, measure_name, ifnull(sum(hours), 0)::BIGINT AS hours_with_data,
       100 * hours_with_data / 720 AS capture_pct, count(*) FILTER (hours >= 18) AS complete_days
FROM (SELECT station_id, unnest(['pm25', 'pm10', 'no2', 'o3']) AS measure_name FROM stations)
LEFT JOIN (
    SELECT station_id, measure_name, time::DATE AS date, count(DISTINCT hour(time)) AS hours
    FROM key_pollutant_values JOIN real_times ON timestamp = text
    WHERE value IS NOT NULL AND date BETWEEN '2025-11-01' AND '2025-11-30'
    GROUP BY ALL
) USING (station_id, measure_name)
GROUP BY station_id, measure_name
