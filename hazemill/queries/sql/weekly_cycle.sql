-- uses: transform_standard
SELECT station_type, day_of_week, hour, count(*) AS readings,
       avg(pm25) AS avg_pm25, avg(no2) AS avg_no2, avg(o3) AS avg_o3,
       avg(pm25) / nullif(any_value(usual), 0) AS pm25_relative
FROM (
    SELECT *, avg(pm25) OVER (PARTITION BY station_type) AS usual
    FROM transform_standard
    WHERE timestamp IS NOT NULL
)
GROUP BY ALL
