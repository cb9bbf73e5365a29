SELECT district_id, extract_date AS date, count(file_name) AS files,
       min(delivered_at) AS first_delivered_at,
       CASE WHEN files = 0 THEN 'missing'
            WHEN first_delivered_at > extract_date + INTERVAL 30 HOURS THEN 'late'
            ELSE 'on_time' END AS status,
       if(status = 'on_time', 0, epoch(first_delivered_at - extract_date) / 3600 - 30) AS hours_late
FROM extract_files
FULL JOIN (
    SELECT DISTINCT district_id, day::DATE AS extract_date
    FROM stations, range(DATE '2025-11-29', DATE '2025-12-03', INTERVAL 1 DAY) days(day)
) USING (district_id, extract_date)
GROUP BY district_id, extract_date
