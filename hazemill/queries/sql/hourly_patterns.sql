-- uses: transform_standard
SELECT hour, round(COLUMNS('^avg_') + sign(COLUMNS('^avg_')) * 1e-9, 2), measurements
FROM (
    SELECT hour, avg(COLUMNS('^(pm25|pm10|no2|o3|aqi)$')) AS "avg_\1", count(*) AS measurements
    FROM transform_standard
    GROUP BY ALL
)
