-- uses: raw_null_audit
SELECT pm25_nulls, no2_nulls FROM raw_null_audit
