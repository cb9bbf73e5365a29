-- uses: scored_standard
SELECT station_type, count(*) AS readings, avg(pm25) AS avg_pm25, avg(aqi) AS avg_aqi
FROM scored_standard
GROUP BY ALL
