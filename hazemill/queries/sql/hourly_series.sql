-- uses: hourly_patterns
SELECT printf('%02d', hour) AS hour_label, unnest(['pm25', 'no2', 'aqi']) AS metric,
       unnest([avg_pm25, avg_no2, avg_aqi]) AS value
FROM hourly_patterns
WHERE hour IS NOT NULL
