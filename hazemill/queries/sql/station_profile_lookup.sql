SELECT * FROM raw_readings LEFT JOIN type_profiles USING (station_type)
