-- uses: key_pollutant_values
SELECT station_id, measure_name, count(value) AS measured, avg(value) AS fill_value,
       if(measured > 0, count(*) - measured, 0) AS filled,
       if(measured > 0, 0, count(*)) AS left_null
FROM key_pollutant_values
GROUP BY station_id, measure_name
