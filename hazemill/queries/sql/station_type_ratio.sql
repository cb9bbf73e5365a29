-- uses: station_type_means
SELECT station_type, avg_pm25,
       max(avg_pm25) FILTER (station_type = 'background') OVER () AS baseline_pm25,
       avg_pm25 / nullif(baseline_pm25, 0) AS ratio
FROM station_type_means
