-- uses: raw_null_audit
SELECT null_cells FROM raw_null_audit
