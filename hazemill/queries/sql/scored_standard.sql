-- The filled readings with their index and band, the time still as text.
-- uses: filled_standard, index_segments
SELECT r.*, base + slope * (pm25 - origin) AS aqi,
       ifnull(label, 'Hazardous') AS health_category, ifnull(color, '#7E0023') AS health_color
FROM filled_standard r LEFT JOIN index_segments ON pm25 > above AND pm25 <= up_to
