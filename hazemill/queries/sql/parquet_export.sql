-- uses: transform_standard
SELECT date, count(*) AS row_count, count(DISTINCT station_id) AS stations, avg(pm25) AS avg_pm25,
       max(aqi) AS max_aqi
FROM transform_standard
GROUP BY ALL
