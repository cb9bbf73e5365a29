-- uses: distinct_messages
SELECT district_id, min(timestamp) AS first_at, max(timestamp) AS last_at, count(*) AS readings,
       count(DISTINCT station_id) AS stations, max(pm25) AS peak_pm25
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY district_id ORDER BY timestamp) AS advisory
    FROM (
        SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY district_id ORDER BY timestamp)
                              + INTERVAL 3 HOURS AS opens
        FROM distinct_messages JOIN stations USING (station_id)
        WHERE pm25 > 55.4 AND timestamp IS NOT NULL
    )
)
GROUP BY district_id, advisory
