FROM raw_readings ANTI JOIN reading_corrections USING (station_id, timestamp)
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, is_delete)
FROM reading_corrections
QUALIFY NOT is_delete AND 1 = row_number() OVER (
    PARTITION BY station_id, timestamp ORDER BY issued_at DESC, correction_id DESC)
