-- uses: station_figures
SELECT station_id,
       if(regexp_matches(station_type, '^[a-z]'), upper(station_type[1]) || station_type[2:],
          station_type) AS type_label,
       round(COLUMNS('^avg_') + sign(COLUMNS('^avg_')) * 1e-9, 1),
       round(max_aqi + sign(max_aqi) * 1e-9)::BIGINT AS max_aqi,
       printf('%.1f%%', round(pct_good + 1e-9, 1)) AS good,
       printf('%.1f%%', round(pct_unhealthy + 1e-9, 1)) AS unhealthy
FROM station_figures
