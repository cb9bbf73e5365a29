-- uses: daily_pm25, station_distances
WITH RECURSIVE unhealthy AS (
    SELECT station_id, date, row_number() OVER (ORDER BY date, station_id) AS id
    FROM daily_pm25 SEMI JOIN station_distances USING (station_id)
    WHERE mean - 55.4 > 1e-9
),
touching AS (
    SELECT a.id, b.id AS other
    FROM unhealthy a
    JOIN station_distances USING (station_id)
    JOIN unhealthy b ON b.station_id = other_id AND abs(a.date - b.date) <= 1
    WHERE km <= 10
),
reached(id, origin) AS (
    SELECT id, id FROM touching GROUP BY id HAVING min(other) = id
    UNION
    SELECT other, origin FROM reached JOIN touching USING (id)
)
SELECT u.station_id, u.date, o.date AS episode_date, o.station_id AS episode_station,
       count(*) OVER (PARTITION BY origin) AS episode_size
FROM unhealthy u
JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) USING (id)
JOIN unhealthy o ON o.id = origin
