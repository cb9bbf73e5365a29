-- uses: daily_pm25
SELECT station_id, count(DISTINCT a.date) + 1 AS days,
       median((b.avg_pm25 - a.avg_pm25) / (b.date - a.date)) AS slope_per_day,
       sum(sign(b.avg_pm25 - a.avg_pm25))::BIGINT AS kendall_s
FROM daily_pm25 a JOIN daily_pm25 b USING (station_id)
WHERE a.date < b.date
GROUP BY ALL
HAVING days >= 10
