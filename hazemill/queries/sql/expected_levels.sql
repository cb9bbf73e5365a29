-- uses: calendar_factors
SELECT station_id, station_type, timestamp, pm25, rush_factor, weekend_factor,
       base_pm25 * rush_factor * weekend_factor AS expected_pm25,
       base_pm10 * rush_factor * weekend_factor AS expected_pm10,
       base_no2 * rush_factor * weekend_factor AS expected_no2,
       pm25 / nullif(expected_pm25, 0) AS pm25_ratio
FROM calendar_factors JOIN type_profiles USING (station_type)
WHERE timestamp IS NOT NULL
