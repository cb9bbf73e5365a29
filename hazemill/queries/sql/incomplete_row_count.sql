-- uses: raw_null_audit
SELECT incomplete_rows, rows_missing_pm25_or_no2 FROM raw_null_audit
