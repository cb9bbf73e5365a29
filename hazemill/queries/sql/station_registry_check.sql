SELECT station_id, count(r.station_id) AS readings,
       count(*) FILTER (r.station_type <> s.station_type) AS mismatched,
       CASE WHEN count(s.station_id) = 0 THEN 'unlisted'
            WHEN readings = 0 THEN 'silent'
            WHEN mismatched > 0 THEN 'type_mismatch'
            ELSE 'ok' END AS status,
       any_value(tidy) FILTER (s.station_id IS NULL AND tidy IN (SELECT station_id FROM stations))
           AS likely_id
FROM (
    SELECT *, translate(trim(station_id, ' '), 'abcdefghijklmnopqrstuvwxyz',
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy
    FROM raw_readings
    WHERE station_id IS NOT NULL
) r
FULL JOIN stations s USING (station_id)
GROUP BY 1
