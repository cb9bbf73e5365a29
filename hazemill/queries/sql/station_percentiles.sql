-- uses: key_pollutant_values
SELECT station_id, measure_name, count(*) AS readings, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.98) AS p98
FROM key_pollutant_values
WHERE station_id IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
