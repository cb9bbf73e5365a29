SELECT column_name, (row_number() OVER ())::INT AS column_position,
       if(column_position <= 3, 'string', 'double') AS data_type, 0::BIGINT AS rows_when_new,
       rows_after, rows_after - filled AS nulls_after
FROM (
    UNPIVOT (SELECT count(*) AS rows_after, count(COLUMNS(*)) FROM raw_readings)
    ON COLUMNS(* EXCLUDE (rows_after)) INTO NAME column_name VALUE filled
)
