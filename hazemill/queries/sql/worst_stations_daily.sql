-- uses: daily_pm25
SELECT date,
       (row_number() OVER (PARTITION BY date ORDER BY avg_pm25 DESC, station_id))::INT AS place,
       station_id, avg_pm25
FROM daily_pm25
WHERE hours >= 18
QUALIFY place <= 10
