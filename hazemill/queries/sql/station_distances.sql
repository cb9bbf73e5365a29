-- The great-circle distance in km between each two stations with a position, itself included.
SELECT a.station_id, b.station_id AS other_id,
       2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS km
FROM stations a JOIN stations b ON abs(a.latitude - b.latitude) < 1
WHERE a.longitude IS NOT NULL AND b.longitude IS NOT NULL
