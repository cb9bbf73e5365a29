-- uses: key_pollutant_values
SELECT *, 0.6745 * (value - station_median)
          / nullif(median(abs(value - station_median))
                   OVER (PARTITION BY station_id, measure_name), 0)
          AS score
FROM (
    SELECT station_id, timestamp, measure_name, value,
           median(value) OVER (PARTITION BY station_id, measure_name) AS station_median
    FROM key_pollutant_values
    WHERE station_id IS NOT NULL AND value IS NOT NULL
)
QUALIFY abs(score) - 3.5 > 1e-9
