-- uses: distinct_messages, station_means, index_segments
SELECT r.*, base + slope * (pm25 - origin) AS aqi, ifnull(label, 'Hazardous') AS health_category
FROM (
    SELECT message_id, d.station_id, timestamp, ifnull(d.pm25, mean_pm25) AS pm25,
           d.pm25 IS NULL AND mean_pm25 IS NOT NULL AS was_filled
    FROM distinct_messages d
    LEFT JOIN station_means m ON d.station_id IS NOT DISTINCT FROM m.station_id
) r
LEFT JOIN index_segments ON pm25 > above AND pm25 <= up_to
