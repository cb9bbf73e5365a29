-- uses: usable_readings
WITH reach AS (
    SELECT station_id, lat_index::INT AS lat_index, lon_index::INT AS lon_index,
           2 * 6371 * asin(sqrt(least(1, sin(radians(0.05e0 * lat_index - latitude) / 2) ** 2
               + cos(radians(latitude)) * cos(radians(0.05e0 * lat_index))
               * sin(radians(0.05e0 * lon_index - longitude) / 2) ** 2))) AS km
    FROM (
        SELECT *, unnest(range(-3600, 3600)) AS lon_index
        FROM stations
        JOIN range(-1800, 1801) AS parallels(lat_index) ON abs(0.05 * lat_index - latitude) < 0.1
        WHERE longitude IS NOT NULL
    )
    WHERE km <= 10
)
SELECT date, lat_index, lon_index, count(*) AS stations,
       weighted_avg(mean, 1 / greatest(km, 0.1) ** 2) AS pm25
FROM (
    SELECT station_id, date, avg(pm25) AS mean
    FROM usable_readings
    WHERE pm25 BETWEEN 0 AND 1000
    GROUP BY ALL
)
JOIN reach USING (station_id)
GROUP BY ALL
