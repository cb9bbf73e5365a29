-- uses: typed_projection, distinct_messages, index_segments
SELECT date, station_id, station_type,
       round(COLUMNS('^(avg|max)_') + sign(COLUMNS('^(avg|max)_')) * 1e-9, 2),
       measurements, good_hours, unhealthy_hours
FROM (
    SELECT timestamp::DATE AS date, station_id, station_type, avg(filled) AS avg_pm25,
           avg(base + slope * (filled - origin)) AS avg_aqi,
           max(base + slope * (filled - origin)) AS max_aqi,
           count(*) AS measurements, count(*) FILTER (filled <= 12) AS good_hours,
           count(*) FILTER (filled > 55.4 OR filled IS NULL) AS unhealthy_hours
    FROM (
        SELECT *, ifnull(pm25, avg(pm25) OVER (PARTITION BY station_id)) AS filled
        FROM (FROM typed_projection UNION ALL BY NAME FROM distinct_messages)
    )
    LEFT JOIN index_segments ON filled > above AND filled <= up_to
    GROUP BY ALL
)
