-- uses: transform_standard
SELECT avg(pm25) FILTER (hour IN (7, 8, 9, 17, 18, 19)) AS rush_avg_pm25,
       avg(pm25) FILTER (hour NOT IN (7, 8, 9, 17, 18, 19)) AS other_avg_pm25,
       100 * (rush_avg_pm25 / nullif(other_avg_pm25, 0) - 1) AS uplift_pct
FROM transform_standard
