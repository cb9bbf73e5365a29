SELECT *, concat_ws(',', if(pm25 IS NULL, 'pm25', NULL), if(no2 IS NULL, 'no2', NULL),
                    if(o3 IS NULL, 'o3', NULL)) AS missing
FROM raw_readings
WHERE missing <> ''
