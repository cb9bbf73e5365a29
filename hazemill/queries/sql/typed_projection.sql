-- The readings with a parsed time, null unless it is real and written in the one accepted way.
SELECT * REPLACE (
    CASE WHEN strftime(try_cast(timestamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = timestamp
          AND length(timestamp) = 19 AND timestamp >= '0001'
         THEN try_cast(timestamp AS TIMESTAMP) END AS timestamp)
FROM raw_readings
