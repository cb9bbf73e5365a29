-- The readings with a station and a real time.
-- uses: typed_projection
SELECT *, date_trunc('hour', timestamp) AS hour_start, timestamp::DATE AS date
FROM typed_projection
WHERE station_id IS NOT NULL AND timestamp IS NOT NULL
