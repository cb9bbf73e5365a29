-- uses: extract_to_csv, real_times
SELECT r.*
FROM extract_to_csv r JOIN real_times ON timestamp = text
WHERE time::DATE = '2025-11-15'
