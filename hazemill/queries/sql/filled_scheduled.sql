-- uses: station_means
SELECT r.* REPLACE (ifnull(pm25, mean_pm25) AS pm25, ifnull(no2, mean_no2) AS no2)
FROM raw_readings r LEFT JOIN station_means USING (station_id)
