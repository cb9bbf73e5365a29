-- uses: transform_standard
SELECT avg(pm25) FILTER (isodow(date) >= 6) AS weekend_avg_pm25,
       avg(pm25) FILTER (isodow(date) < 6) AS weekday_avg_pm25,
       100 * (weekend_avg_pm25 / nullif(weekday_avg_pm25, 0) - 1) AS change_pct
FROM transform_standard
