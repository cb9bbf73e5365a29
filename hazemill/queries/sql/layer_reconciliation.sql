-- uses: raw_null_audit, transform_stats
SELECT row_count AS raw_count, pm25_nulls AS raw_pm25_nulls, null_cells AS raw_null_cells,
       total_records AS analytics_count, row_count = total_records AS counts_match, avg_aqi
FROM raw_null_audit POSITIONAL JOIN transform_stats
