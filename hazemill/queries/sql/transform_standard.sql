-- uses: scored_standard, real_times
SELECT r.* EXCLUDE (health_category, health_color) REPLACE (time AS timestamp),
       hour(time) AS hour, dayofweek(time) AS day_of_week, time::DATE AS date,
       health_category, health_color
FROM scored_standard r LEFT JOIN real_times ON timestamp = text
