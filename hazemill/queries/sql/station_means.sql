-- Each station's whole-table means. Rows without a station are one group.
SELECT station_id, least(greatest(avg(pm25), min(pm25)), max(pm25)) AS mean_pm25,
       avg(COLUMNS('^(pm10|no2|o3)$')) AS "mean_\1"
FROM raw_readings
GROUP BY ALL
