-- Each live message once, with its time parsed.
-- uses: real_times
SELECT DISTINCT m.* REPLACE (time AS timestamp)
FROM live_readings m LEFT JOIN real_times ON timestamp = text
