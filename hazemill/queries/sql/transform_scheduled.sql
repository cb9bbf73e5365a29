-- uses: column_backfill, station_means, real_times
SELECT r.* REPLACE (time AS timestamp, ifnull(pm25, mean_pm25) AS pm25,
                    ifnull(no2, mean_no2) AS no2)
FROM column_backfill r
LEFT JOIN station_means USING (station_id)
LEFT JOIN real_times ON timestamp = text
