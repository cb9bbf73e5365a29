-- uses: scored_standard
SELECT band, count(health_category) AS readings,
       round(100 * readings / nullif(sum(readings) OVER (), 0) + 1e-9, 1) AS pct
FROM unnest(['Good', 'Moderate', 'Unhealthy for Sensitive Groups', 'Unhealthy']) AS bands(band)
LEFT JOIN scored_standard ON band = if(pm25 <= 55.4, health_category, 'Unhealthy')
GROUP BY band
