-- uses: accepted_lines, index_segments
SELECT count(*) AS raw_count, count(*) - count(pm25) AS raw_pm25_nulls,
       2 * count(*) - count(pm25) - count(no2) AS raw_null_cells, count(aqi) AS analytics_count,
       count(*) = count(aqi) AS counts_match, round(avg(aqi) + sign(avg(aqi)) * 1e-9, 2) AS avg_aqi
FROM (
    SELECT *, base + if(label = 'Hazardous', 1, slope) * (ifnull(pm25, 0) - origin) AS aqi
    FROM accepted_lines JOIN index_segments ON ifnull(pm25, 0) > above AND ifnull(pm25, 0) <= up_to
)
