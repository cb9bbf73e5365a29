-- uses: index_segments
SELECT station_id, count(*) AS measured, avg(abs(fill - pm25)) AS mean_abs_error,
       100 * avg((own.label <> filled.label)::INT) AS pct_wrong_band
FROM (
    SELECT station_id, pm25, avg(pm25) OVER (
        PARTITION BY station_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS fill
    FROM raw_readings
)
JOIN index_segments own ON pm25 - 1e-9 > own.above AND pm25 - 1e-9 <= own.up_to
JOIN index_segments filled ON fill - 1e-9 > filled.above AND fill - 1e-9 <= filled.up_to
GROUP BY ALL
