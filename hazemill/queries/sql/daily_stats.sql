-- uses: transform_standard
SELECT date, station_id, station_type,
       round(COLUMNS('^(avg|max|min)_') + sign(COLUMNS('^(avg|max|min)_')) * 1e-9, 2),
       measurements, good_hours, unhealthy_hours
FROM (
    SELECT date, station_id, station_type,
           avg(pm25) AS avg_pm25, max(pm25) AS max_pm25, min(pm25) AS min_pm25,
           avg(COLUMNS('^(pm10|no2|o3|aqi)$')) AS "avg_\1", max(aqi) AS max_aqi,
           count(*) AS measurements, count(*) FILTER (pm25 <= 12) AS good_hours,
           count(*) FILTER (pm25 > 55.4 OR pm25 IS NULL) AS unhealthy_hours
    FROM transform_standard
    GROUP BY ALL
)
