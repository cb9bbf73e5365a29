-- uses: transform_scheduled
SELECT hour(timestamp) AS hour, avg(COLUMNS('^(pm25|no2|aqi)$')) AS "avg_\1"
FROM transform_scheduled
GROUP BY ALL
