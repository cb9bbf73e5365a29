-- uses: transform_standard
SELECT COLUMNS('^total_'), round(COLUMNS('^(avg|max)_') + sign(COLUMNS('^(avg|max)_')) * 1e-9, 2),
       round(100 * COLUMNS('^pct_') / nullif(total_records, 0) + 1e-9, 1)
FROM (
    SELECT count(*) AS total_records, count(DISTINCT date) AS total_days,
           count(DISTINCT station_id) AS total_stations,
           avg(pm25) AS avg_pm25, max(pm25) AS max_pm25, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi,
           count(*) FILTER (pm25 <= 12) AS pct_good,
           count(*) FILTER (pm25 > 12 AND pm25 <= 35.4) AS pct_moderate,
           count(*) FILTER (pm25 > 55.4 OR pm25 IS NULL) AS pct_unhealthy
    FROM transform_standard
)
