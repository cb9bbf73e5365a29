-- uses: aqi_scheduled
SELECT count(*) AS total_records, round(avg(aqi) + sign(avg(aqi)) * 1e-9, 2) AS avg_aqi
FROM aqi_scheduled
