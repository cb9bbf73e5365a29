-- uses: usable_readings
WITH days AS (
    SELECT station_id, measure_name, date, avg(level) AS mean, mean - daily_limit > 1e-9 AS exceeds
    FROM (
        SELECT station_id, measure_name, date, hour_start, avg(value) AS level
        FROM (UNPIVOT usable_readings ON pm25, pm10, no2, o3, so2, co, temperature, humidity
              INTO NAME measure_name VALUE value)
        GROUP BY ALL
    )
    JOIN measure_specs USING (measure_name)
    WHERE daily_limit IS NOT NULL
    GROUP BY station_id, measure_name, date, daily_limit
    HAVING count(*) >= 18
),
streaks AS (
    SELECT *, date - (row_number() OVER (
        PARTITION BY station_id, measure_name, exceeds ORDER BY date))::INT AS streak
    FROM days
)
SELECT station_id, measure_name, count(*) AS valid_days,
       count(*) FILTER (exceeds) AS exceedance_days,
       max(mean) AS max_daily_mean, max(if(exceeds, length, 0)) AS longest_streak
FROM (
    SELECT *, count(*) OVER (PARTITION BY station_id, measure_name, exceeds, streak) AS length
    FROM streaks
)
GROUP BY ALL
