-- uses: usable_readings
SELECT district_id, date, count(*) AS readings,
       count(*) FILTER (pm25 > 55.4) AS unhealthy_readings,
       100 * unhealthy_readings / readings AS pct_unhealthy,
       count(DISTINCT station_id) FILTER (pm25 > 55.4) AS stations_affected,
       first(station_id ORDER BY pm25 DESC, station_id) AS worst_station, max(pm25) AS peak_pm25
FROM usable_readings JOIN stations USING (station_id)
WHERE pm25 IS NOT NULL
GROUP BY district_id, date
HAVING unhealthy_readings > 0
