-- uses: distinct_messages
SELECT district_id, date_trunc('hour', timestamp) + to_hours(ahead) AS period_end,
       count(*) AS readings, avg(pm25) AS avg_pm25, max(pm25) AS max_pm25
FROM (SELECT *, unnest(range(1, 25)) AS ahead FROM distinct_messages)
JOIN stations USING (station_id)
WHERE pm25 IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
