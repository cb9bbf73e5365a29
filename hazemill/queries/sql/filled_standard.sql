-- uses: station_means
SELECT r.* REPLACE (ifnull(pm25, mean_pm25) AS pm25, ifnull(pm10, mean_pm10) AS pm10,
                    ifnull(no2, mean_no2) AS no2, ifnull(o3, mean_o3) AS o3)
FROM raw_readings r JOIN station_means m ON r.station_id IS NOT DISTINCT FROM m.station_id
