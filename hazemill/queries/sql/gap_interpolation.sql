-- uses: hourly_pm25
SELECT station_id, hour_start + to_hours(step) AS hour_start, (span - 1)::INT AS gap_hours,
       pm25 + (next_pm25 - pm25) * step / span AS pm25
FROM (
    SELECT *, lead(pm25) OVER later AS next_pm25,
           date_diff('hour', hour_start, lead(hour_start) OVER later) AS span
    FROM hourly_pm25
    WINDOW later AS (PARTITION BY station_id ORDER BY hour_start)
)
JOIN range(1, 7) AS steps(step) ON step < span
WHERE span <= 7
