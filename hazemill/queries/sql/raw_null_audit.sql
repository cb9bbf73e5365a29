SELECT count(*) AS row_count, count(*) - count(pm25) AS pm25_nulls,
       count(*) - count(no2) AS no2_nulls, count(*) - count(o3) AS o3_nulls,
       count(*) - count(pm25 + no2 + o3) AS incomplete_rows,
       count(*) - count(pm25 + no2) AS rows_missing_pm25_or_no2,
       pm25_nulls + no2_nulls AS null_cells, row_count > 0 AS has_rows
FROM raw_readings
