-- uses: index_segments
SELECT r.*, base + if(label = 'Hazardous', 1, slope) * (ifnull(pm25, 0) - origin) AS aqi,
       label AS health_category
FROM raw_readings r JOIN index_segments ON ifnull(pm25, 0) > above AND ifnull(pm25, 0) <= up_to
