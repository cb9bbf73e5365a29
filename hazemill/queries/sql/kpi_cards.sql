-- uses: summary_stats
SELECT metric, value,
       CASE metric
           WHEN 'total_records' THEN format('{:,}', value::BIGINT)
           WHEN 'total_stations' THEN value::BIGINT::VARCHAR
           ELSE printf('%.1f', round(value + sign(value) * 1e-9, 1) + 0e0)
                || if(metric LIKE 'pct%', '%', '')
       END AS display
FROM (SELECT COLUMNS(*)::DOUBLE FROM summary_stats)
UNPIVOT INCLUDE NULLS (value FOR metric IN (
    total_records, total_stations, avg_pm25, avg_aqi, pct_good, pct_unhealthy))
