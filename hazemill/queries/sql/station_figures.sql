-- The unrounded figures behind the station summary and the station report.
-- uses: scored_standard
SELECT station_id, station_type, avg(pm25) AS avg_pm25, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi,
       count(*) AS readings,
       100 * count(*) FILTER (pm25 <= 12) / readings AS pct_good,
       100 * count(*) FILTER (pm25 > 55.4 AND pm25 <= 250.4) / readings AS pct_unhealthy
FROM scored_standard
GROUP BY station_id, station_type
