-- uses: usable_readings
WITH plausible AS (
    SELECT station_id, hour_start, measure_name, avg(value) AS mean,
           if(min(value) = max(value) AND min(value) <> 0, min(value), NULL) AS level
    FROM (
        UNPIVOT (SELECT DISTINCT * FROM usable_readings WHERE date BETWEEN '2025-11-01' AND '2025-11-30')
        ON pm25, pm10, no2, o3 INTO NAME measure_name VALUE value
    ) LEFT JOIN measure_specs USING (measure_name)
    WHERE ifnull(value BETWEEN min_valid AND max_valid, true)
    GROUP BY station_id, hour_start, measure_name
), measured AS (
    FROM (
        SELECT *, hour_start - to_hours(row_number() OVER (
            PARTITION BY station_id, measure_name, level ORDER BY hour_start)) AS run
        FROM plausible
    )
    QUALIFY count(level) OVER (PARTITION BY station_id, measure_name, level, run) < 6
), filled AS (
    SELECT g.*, if(a.hour_start = g.hour_start, a.mean, NULL) AS own,
           if(b.hour_start - a.hour_start <= INTERVAL 7 HOURS AND own IS NULL,
              a.mean + (b.mean - a.mean) * epoch(g.hour_start - a.hour_start)
                     / epoch(b.hour_start - a.hour_start), NULL) AS line,
           coalesce(own, line, usual) AS value,
           CASE WHEN own IS NOT NULL THEN 'measured' WHEN line IS NOT NULL THEN 'interpolated'
                WHEN usual IS NOT NULL THEN 'station_mean' ELSE 'missing' END AS flag
    FROM (
        SELECT station_id, hour_start, measure_name
        FROM stations, unnest(['pm25', 'pm10', 'no2', 'o3']) m(measure_name),
             range(TIMESTAMP '2025-11-01', TIMESTAMP '2025-12-01', INTERVAL 1 HOUR) h(hour_start)
    ) g
    ASOF LEFT JOIN measured a
        ON a.station_id = g.station_id AND a.measure_name = g.measure_name AND g.hour_start >= a.hour_start
    ASOF LEFT JOIN measured b
        ON b.station_id = g.station_id AND b.measure_name = g.measure_name AND g.hour_start <= b.hour_start
    LEFT JOIN (SELECT station_id, measure_name, avg(mean) AS usual FROM measured GROUP BY ALL) u
        ON u.station_id = g.station_id AND u.measure_name = g.measure_name
)
SELECT station_id, hour_start,
       max(value) FILTER (measure_name = 'pm25') AS pm25,
       max(flag) FILTER (measure_name = 'pm25') AS pm25_flag,
       max(value) FILTER (measure_name = 'pm10') AS pm10,
       max(flag) FILTER (measure_name = 'pm10') AS pm10_flag,
       max(value) FILTER (measure_name = 'no2') AS no2,
       max(flag) FILTER (measure_name = 'no2') AS no2_flag,
       max(value) FILTER (measure_name = 'o3') AS o3,
       max(flag) FILTER (measure_name = 'o3') AS o3_flag
FROM filled
GROUP BY station_id, hour_start
