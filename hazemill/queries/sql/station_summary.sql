-- uses: station_figures
SELECT station_id, station_type,
       round(COLUMNS('^(avg|max)_') + sign(COLUMNS('^(avg|max)_')) * 1e-9, 2),
       readings AS total_measurements, round(COLUMNS('^pct_') + 1e-9, 1)
FROM station_figures
