-- uses: usable_readings
SELECT station_id, hour_start, weight,
       if(bool_or(age IN (1, 2)), sum(past.pm25 * weight ** age) / sum(weight ** age), NULL)
           AS nowcast
FROM (
    SELECT *, date_diff('hour', past.hour_start, hour_start) AS age
    FROM (
        SELECT station_id, hour_start, unnest(pasts) AS past,
               if(highest = 0, 1, greatest(lowest / highest, 0.5)) AS weight
        FROM (
            SELECT *, list(h) OVER recent AS pasts, min(pm25) OVER recent AS lowest,
                   max(pm25) OVER recent AS highest
            FROM (
                SELECT station_id, hour_start, avg(pm25) AS pm25
                FROM usable_readings
                WHERE pm25 >= 0
                GROUP BY ALL
            ) h
            WINDOW recent AS (
                PARTITION BY station_id ORDER BY hour_start RANGE INTERVAL 11 HOURS PRECEDING)
        )
    )
)
GROUP BY ALL
