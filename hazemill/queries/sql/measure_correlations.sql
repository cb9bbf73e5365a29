WITH usable AS MATERIALIZED (
    SELECT id, station_type, measure_name,
           if(value NOT BETWEEN min_valid AND max_valid, NULL, value) AS value
    FROM (SELECT *, row_number() OVER () AS id FROM raw_readings)
    UNPIVOT INCLUDE NULLS (value FOR measure_name IN (
        pm25, pm10, no2, o3, so2, co, temperature, humidity))
    LEFT JOIN measure_specs USING (measure_name)
)
SELECT a.station_type, a.measure_name AS measure_a, b.measure_name AS measure_b,
       count(a.value + b.value) AS pairs,
       if(count(DISTINCT a.value + 0 * b.value) > 1 AND count(DISTINCT b.value + 0 * a.value) > 1,
          corr(a.value, b.value), NULL) AS correlation
FROM usable a JOIN usable b ON a.id = b.id AND a.measure_name < b.measure_name
GROUP BY ALL
