-- uses: typed_projection
SELECT *, if(hour(timestamp) IN (7, 8, 9, 17, 18, 19), 1.5, 1)::DOUBLE AS rush_factor,
       if(isodow(timestamp) >= 6, 0.7, 1)::DOUBLE AS weekend_factor
FROM typed_projection
