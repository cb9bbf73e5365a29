-- uses: station_means, station_distances
SELECT station_id, mean_pm25 AS avg_pm25, count(other_id)::INT AS neighbours,
       arg_min(other_id, place) AS nearest_id, median(other_pm25) AS neighbour_pm25,
       mean_pm25 / nullif(neighbour_pm25, 0) AS ratio
FROM station_means
SEMI JOIN station_distances USING (station_id)
LEFT JOIN (
    SELECT d.station_id, other_id, mean_pm25 AS other_pm25,
           row_number() OVER (PARTITION BY d.station_id ORDER BY km, other_id) AS place
    FROM station_distances d JOIN station_means m ON m.station_id = other_id
    WHERE km <= 25 AND other_id <> d.station_id AND mean_pm25 IS NOT NULL
    QUALIFY place <= 3
) USING (station_id)
WHERE mean_pm25 IS NOT NULL
GROUP BY station_id, mean_pm25
