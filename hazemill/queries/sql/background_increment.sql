-- uses: hourly_pm25
SELECT station_id, district_id, station_type, count(*) AS matched_hours, avg(pm25) AS avg_pm25,
       avg(background) AS avg_background, avg(pm25) - avg(background) AS increment
FROM (
    SELECT *, avg(pm25) FILTER (station_type = 'background') OVER (
        PARTITION BY district_id, hour_start) AS background
    FROM hourly_pm25 JOIN stations USING (station_id)
)
WHERE station_type IS DISTINCT FROM 'background' AND background IS NOT NULL
GROUP BY ALL
