-- uses: distinct_messages, index_segments
SELECT station_id, station_type,
       round(COLUMNS('^(avg|max)_') + sign(COLUMNS('^(avg|max)_')) * 1e-9, 2),
       total_measurements, round(100 * COLUMNS('^pct_') / total_measurements + 1e-9, 1)
FROM (
    SELECT station_id, station_type, avg(filled) AS avg_pm25,
           avg(base + slope * (filled - origin)) AS avg_aqi,
           max(base + slope * (filled - origin)) AS max_aqi, count(*) AS total_measurements,
           count(*) FILTER (filled <= 12) AS pct_good,
           count(*) FILTER (filled > 55.4 AND filled <= 250.4) AS pct_unhealthy
    FROM (
        SELECT *, ifnull(pm25, avg(pm25) OVER (PARTITION BY station_id)) AS filled
        FROM distinct_messages
    )
    LEFT JOIN index_segments ON filled > above AND filled <= up_to
    GROUP BY ALL
)
