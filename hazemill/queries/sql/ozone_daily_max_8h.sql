-- uses: usable_readings
SELECT station_id, date, count(*)::INT AS valid_periods, max(level) AS max_8h_o3
FROM (
    SELECT station_id, date, first_hour, avg(o3) AS level
    FROM (SELECT station_id, date, hour_start, avg(o3) AS o3 FROM usable_readings GROUP BY ALL)
    JOIN range(17) AS periods(first_hour) ON hour(hour_start) BETWEEN first_hour AND first_hour + 7
    GROUP BY ALL
    HAVING count(o3) >= 6
)
GROUP BY ALL
