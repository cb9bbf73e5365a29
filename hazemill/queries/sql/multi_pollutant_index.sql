WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM raw_readings),
pieces AS (
    SELECT measure_name, piece, levels[piece] AS low, levels[piece + 1] AS high,
           [0, 50, 100, 150, 200, 300][piece] AS base, [50, 50, 50, 50, 100, 100][piece] AS rise
    FROM (SELECT *, [0] || breakpoints AS levels, unnest(range(1, 7)) AS piece FROM measure_specs)
    WHERE len(breakpoints) = 6
    QUALIFY count(*) FILTER (low < high) OVER (PARTITION BY measure_name) = 6
),
scores AS (
    SELECT id, measure_name, base + rise * (value - low) / (high - low) AS score,
           max(score) OVER (PARTITION BY id) AS best
    FROM (UNPIVOT numbered ON pm25, pm10, no2, o3, so2, co, temperature, humidity
          INTO NAME measure_name VALUE value)
    JOIN pieces USING (measure_name)
    WHERE (value > low OR piece = 1) AND (value <= high OR piece = 6)
)
SELECT station_id, timestamp, count(score)::INT AS scored, max(score) AS overall_index,
       min(measure_name) FILTER (score >= best - 1e-9) AS dominant
FROM numbered LEFT JOIN scores USING (id)
GROUP BY id, station_id, timestamp
