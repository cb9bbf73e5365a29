-- uses: daily_stats, hourly_patterns, station_summary
SELECT dataset, count(measurements) AS records, ifnull(sum(measurements), 0)::BIGINT AS readings,
       count(measurements) - count(avg_pm25) AS null_means, max(avg_pm25) AS max_avg_pm25
FROM unnest(['daily_stats', 'hourly_patterns', 'station_summary']) AS datasets(dataset)
LEFT JOIN (
    SELECT 'daily_stats' AS dataset, measurements, avg_pm25 FROM daily_stats
    UNION ALL SELECT 'hourly_patterns', measurements, avg_pm25 FROM hourly_patterns
    UNION ALL SELECT 'station_summary', total_measurements, avg_pm25 FROM station_summary
) USING (dataset)
GROUP BY ALL
