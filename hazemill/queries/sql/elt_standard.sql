-- uses: accepted_lines, real_times, index_segments
SELECT COLUMNS('^total_'), round(COLUMNS('^(avg|max)_') + sign(COLUMNS('^(avg|max)_')) * 1e-9, 2),
       round(100 * COLUMNS('^pct_') / total_records + 1e-9, 1)
FROM (
    SELECT count(*) AS total_records, count(DISTINCT time::DATE) AS total_days,
           count(DISTINCT station_id) AS total_stations,
           avg(filled) AS avg_pm25, max(filled) AS max_pm25,
           avg(base + slope * (filled - origin)) AS avg_aqi,
           max(base + slope * (filled - origin)) AS max_aqi,
           count(*) FILTER (label = 'Good') AS pct_good,
           count(*) FILTER (label = 'Moderate') AS pct_moderate,
           count(*) FILTER (filled > 55.4 OR filled IS NULL) AS pct_unhealthy
    FROM (
        SELECT *, ifnull(pm25, avg(pm25) OVER (PARTITION BY station_id)) AS filled
        FROM accepted_lines
    )
    LEFT JOIN real_times ON timestamp = text
    LEFT JOIN index_segments ON filled > above AND filled <= up_to
)
