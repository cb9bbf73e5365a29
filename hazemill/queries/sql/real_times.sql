-- Every real time that occurs in an input table, as text and parsed.
-- uses: extract_lines
SELECT text, try_cast(text AS TIMESTAMP) AS time
FROM (
    SELECT timestamp AS text FROM raw_readings
    UNION SELECT timestamp FROM live_readings
    UNION SELECT timestamp FROM reading_corrections
    UNION SELECT timestamp FROM extract_lines
)
WHERE strftime(time, '%Y-%m-%d %H:%M:%S') = text AND length(text) = 19 AND text >= '0001'
