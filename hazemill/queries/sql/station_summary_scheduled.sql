-- uses: transform_scheduled
SELECT station_id, station_type, round(COLUMNS('^avg_') + sign(COLUMNS('^avg_')) * 1e-9, 1),
       round(peak + sign(peak) * 1e-9) AS max_aqi, round(100 * COLUMNS('_pct$') + 1e-9, 1)
FROM (
    SELECT station_id, station_type, avg(pm25) AS avg_pm25, avg(aqi) AS avg_aqi, max(aqi) AS peak,
           avg((health_category = 'Good')::INT) AS good_pct, avg((aqi > 150)::INT) AS unhealthy_pct
    FROM transform_scheduled
    GROUP BY ALL
)
