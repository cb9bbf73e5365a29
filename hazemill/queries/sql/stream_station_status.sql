-- uses: distinct_messages, index_segments
SELECT station_id, message_id, timestamp, pm25, base + slope * (pm25 - origin) AS aqi,
       label AS health_category
FROM distinct_messages JOIN index_segments ON pm25 > above AND pm25 <= up_to
WHERE station_id IS NOT NULL AND timestamp IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY station_id ORDER BY timestamp DESC, received_at DESC, message_id DESC)
